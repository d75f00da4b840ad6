-- uses: qc_whitelist
SELECT sample_id, count(*) AS cells, sum(listings)::BIGINT AS listings FROM qc_whitelist GROUP BY sample_id
