-- uses: winning_studies, largest_overlap
WITH locations AS (
    SELECT nct_id, title, generate_subscripts(locations, 1) AS place, unnest(locations) AS site
    FROM winning_studies
),
sites AS (
    SELECT nct_id, place::INTEGER AS site_no, title, coalesce(site ->> 'facility', '') AS facility,
           coalesce(site ->> 'city', '') AS city, coalesce(site ->> 'state', '') AS state_name,
           left(coalesce(site ->> 'zip', ''), 5) AS zip5
    FROM locations WHERE (site ->> 'country') = 'United States'
)
SELECT sites.*, unit_id FROM sites LEFT JOIN largest_overlap ON zcta = zip5
