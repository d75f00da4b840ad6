-- uses: entry_likelihoods
SELECT cell_id, count(*) AS regions, sum(binomial) AS binomial, sum(beta_binomial) AS beta_binomial
FROM entry_likelihoods GROUP BY cell_id
