WITH p AS (
    SELECT DISTINCT user_id, trim(part) AS preference
    FROM (SELECT user_id, unnest(string_split(travel_preference, ',')) AS part
          FROM app_users WHERE role = 'tourist')
    WHERE trim(part) <> '')
SELECT preference, count(*) AS user_count FROM p GROUP BY preference
