-- uses: access_screen
WITH RECURSIVE queue AS (
    SELECT *, row_number() OVER (ORDER BY screen_score DESC NULLS LAST, unit_id) AS place
    FROM access_screen
),
walk(pick_no, place, metros, counties, macs) AS (
    SELECT 0, 0::BIGINT, 0, 0, []::VARCHAR[]
    UNION ALL
    SELECT pick_no + 1, q.place, metros + (unit_type = 'cbsa')::INTEGER,
           counties + (unit_type = 'county')::INTEGER, list_distinct(list_append(macs, mac))
    FROM walk w JOIN queue q ON q.place > w.place
    WHERE pick_no < 10
      AND NOT (unit_type = 'cbsa' AND 10 - pick_no <= 3 - counties)
      AND NOT (unit_type = 'county' AND 10 - pick_no <= 4 - metros)
      AND NOT (coalesce(list_contains(macs, mac), false) AND 10 - pick_no <= 4 - len(macs))
    QUALIFY row_number() OVER (ORDER BY q.place) = 1
)
SELECT pick_no, unit_id, unit_type, states, mac, screen_score,
       bool_or(pick_no = 10 AND metros >= 4 AND counties >= 3 AND len(macs) >= 4) OVER () AS quotas_met
FROM walk JOIN queue USING (place)
