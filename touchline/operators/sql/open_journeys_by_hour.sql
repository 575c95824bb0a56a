-- uses: events, touchpoints
WITH journeys AS (
    SELECT min(click_timestamp_rel) AS first, greatest(max(click_timestamp_rel), max(conversion_timestamp_rel)) AS last
    FROM touchpoints WHERE is_conversion_journey = 1 AND conversion_id IS NOT NULL
    GROUP BY user_id, conversion_id
),
hours AS (
    SELECT unnest(range(min(first) // 3600, max(last) // 3600 + 1)) * 3600 AS hour_start FROM journeys
),
-- the most are open in the first second of an hour or in one in which a journey opens
moments AS (SELECT hour_start AS at FROM hours UNION SELECT first FROM journeys),
open AS (
    SELECT m.at, count(j.first) AS journeys FROM moments m LEFT JOIN journeys j ON m.at BETWEEN j.first AND j.last GROUP BY m.at
)
SELECT h.hour_start,
       (SELECT count(*) FROM journeys j WHERE j.first // 3600 * 3600 = h.hour_start) AS opened,
       (SELECT count(*) FROM journeys j WHERE j.last // 3600 * 3600 = h.hour_start) AS ended,
       (SELECT count(*) FROM journeys j WHERE j.first < h.hour_start + 3600 AND j.last >= h.hour_start) AS open_journeys,
       (SELECT max(o.journeys) FROM open o WHERE o.at // 3600 * 3600 = h.hour_start) AS most_at_once
FROM hours h
