-- uses: unit_rollup
WITH supplied AS (
    SELECT *, {r3: 10000 * eye_providers / nullif(pop65, 0)} AS providers_per_10k FROM unit_rollup
)
SELECT *, {r1: 100 * ({pct: pop65} + {pct: svi} + {pct: ma_pct} + (1 - {pct: providers_per_10k})) / 4}
          AS screen_score
FROM supplied
