WITH parsed AS (
    SELECT *, try(decode(msg_value)) AS text, if(json_valid(text), try_cast(text AS JSON), NULL) AS document
    FROM topic_messages
), typed AS (
    SELECT *, document ->> '$.timestamp' AS stamp, document ->> '$.bpm' AS rate,
           regexp_extract(stamp[20:], '([+-])(\d\d):?(\d\d)?$', ['sign', 'hours', 'minutes']) AS suffix
    FROM parsed
)
SELECT topic_partition, msg_offset, broker_ts, msg_value,
       $time(stamp) - to_minutes(if(suffix.sign = '-', -1, 1) * (
           60 * coalesce(try_cast(suffix.hours AS INTEGER), 0) + coalesce(try_cast(suffix.minutes AS INTEGER), 0)))
           AS event_ts,
       document ->> '$.event_type' AS event_type, $integer(rate) AS bpm, document ->> '$.device_id' AS device_id,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN text IS NULL THEN 'bad_utf8'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN stamp IS NOT NULL AND event_ts IS NULL THEN 'bad_timestamp'
            WHEN rate IS NOT NULL AND bpm IS NULL THEN 'bad_bpm' END AS reason
FROM typed
