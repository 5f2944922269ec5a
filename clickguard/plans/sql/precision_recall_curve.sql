WITH sc AS (SELECT coalesce(ctr::DOUBLE, 0.0) AS score, CASE WHEN fraud THEN 1 ELSE 0 END AS label FROM ad_performance),
ps AS (SELECT score AS threshold, sum(label) AS pos, sum(1 - label) AS neg FROM sc GROUP BY score),
cu AS (SELECT threshold, pos, neg, sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp, sum(pos) OVER () AS P FROM ps),
curve AS (SELECT threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp::DOUBLE / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp::DOUBLE / P END AS recall, pos, neg FROM cu)
SELECT threshold, tp, fp, precision, recall FROM curve
