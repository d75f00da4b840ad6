-- uses: knn_graph
WITH RECURSIVE edges AS (
    SELECT src, dst,
           greatest(0, distance - coalesce(min(nullif(distance, 0)) OVER (PARTITION BY src), 0)) AS gap
    FROM knn_graph
), bisection AS (
    SELECT src, list(gap) AS gaps, 0::DOUBLE AS log_sigma, 64::DOUBLE AS stride
    FROM edges GROUP BY src HAVING count(*) FILTER (gap = 0) < log2(15) AND count(*) > log2(15)
    UNION ALL
    SELECT src, gaps,
           log_sigma + if(list_sum(list_transform(gaps, lambda g: exp(-g / exp(log_sigma)))) > log2(15),
                          -stride, stride),
           stride / 2
    FROM bisection WHERE stride > 1e-15
), directed AS (
    SELECT src, dst, if(gap = 0, 1, coalesce(exp(-gap / exp(log_sigma)), 0)) AS w
    FROM edges LEFT JOIN (SELECT * FROM bisection WHERE stride <= 1e-15) USING (src)
), pairs AS (
    SELECT least(src, dst) AS cell_a, greatest(src, dst) AS cell_b,
           sum(w) - if(count(*) = 2, product(w), 0) AS united, count(*) = 2 AS mutual
    FROM directed GROUP BY 1, 2
)
SELECT cell_a, cell_b, if(united < 1e-9, 0, united) AS weight, mutual FROM pairs
