WITH jurisdictions(mac, states) AS (VALUES
    ('JE', 'CA HI NV'), ('JF', 'AK AZ ID MT ND OR SD UT WA WY'), ('J5', 'IA KS MO NE'),
    ('J6', 'IL MN WI'), ('J8', 'IN MI'), ('J15', 'KY OH'), ('JH', 'AR CO LA MS NM OK TX'),
    ('JL', 'DE DC MD NJ PA'), ('JJ', 'AL GA TN'), ('JM', 'NC SC VA WV'), ('JN', 'FL'),
    ('JK', 'CT ME MA NH NY RI VT')
),
counties AS (
    SELECT {pad5: a.fips} AS fips, {trim: usps} AS state_code, {trim: a.county_name} AS county_name,
           {number: intptlat} AS lat, {number: intptlong} AS lon
    FROM area_files a WHERE file_kind = 'gazetteer' AND a.fips IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {pad5: a.fips} ORDER BY line_no) = 1
)
SELECT counties.*, mac
FROM counties
LEFT JOIN (SELECT mac, unnest(string_split(states, ' ')) AS state_code FROM jurisdictions) USING (state_code)
