-- uses: entry_likelihoods
SELECT feature_index, count(*) AS cells, sum(binomial) AS binomial, sum(beta_binomial) AS beta_binomial
FROM entry_likelihoods GROUP BY feature_index
