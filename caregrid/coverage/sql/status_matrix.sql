-- uses: labelled_listings, drug_dim, formulary_stats
SELECT rxcui, string_agg(coalesce(status, '-'), '' ORDER BY formulary_id) AS vector
FROM drug_dim CROSS JOIN formulary_stats LEFT JOIN labelled_listings USING (rxcui, formulary_id)
GROUP BY rxcui
