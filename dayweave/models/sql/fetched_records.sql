-- uses: good_responses
SELECT * EXCLUDE (document),
       unnest(document -> '$.data[*]') AS record,
       generate_subscripts(document -> '$.data[*]', 1) AS place
FROM good_responses
