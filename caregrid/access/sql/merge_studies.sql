-- uses: winning_studies
SELECT nct_id, page_id, overall_status, title, len(locations) AS n_locations, n_copies
FROM winning_studies
