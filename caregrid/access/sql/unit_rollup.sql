-- uses: assign_units, county_metrics, clean_rurality
WITH pool AS (FROM assign_units WHERE state_code IS DISTINCT FROM 'CT'),
sums AS (
    SELECT unit_id, unit_type, min(unit_name) AS unit_name,
           coalesce(string_agg(DISTINCT state_code, ',' ORDER BY state_code), '') AS states,
           min(mac) AS mac, sum(m.pop65)::BIGINT AS pop65,
           sum(medicare_benes)::BIGINT AS medicare_benes, sum(eye_providers)::BIGINT AS eye_providers,
           {r4: sum(m.svi * m.pop65) / nullif(sum(m.pop65), 0)} AS svi,
           {r4: sum(m.ma_pct * m.pop65) / nullif(sum(m.pop65), 0)} AS ma_pct
    FROM pool JOIN county_metrics m USING (fips)
    WHERE m.svi IS NOT NULL AND m.ma_pct IS NOT NULL
    GROUP BY unit_id, unit_type
),
rural AS (SELECT unit_id, max(rucc) AS rucc FROM pool JOIN clean_rurality USING (fips) GROUP BY unit_id)
SELECT * FROM sums LEFT JOIN rural USING (unit_id)
