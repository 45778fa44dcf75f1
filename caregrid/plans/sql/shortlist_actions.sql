-- uses: fired_rules
SELECT * EXCLUDE (pool) FROM fired_rules WHERE pool = 'shortlist'
