-- uses: typed_weather
SELECT * EXCLUDE (loaded_at) FROM typed_weather
