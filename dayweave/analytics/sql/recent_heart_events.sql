SELECT * FROM heart_events QUALIFY row_number() OVER (ORDER BY id DESC) <= 100
