WITH sc AS (SELECT coalesce(ctr::DOUBLE, 0.0) AS score, CASE WHEN fraud THEN 1 ELSE 0 END AS label FROM ad_performance),
ps AS (SELECT score AS threshold, sum(label) AS pos, sum(1 - label) AS neg FROM sc GROUP BY score),
cu AS (SELECT threshold, pos, neg, sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp, sum(pos) OVER () AS P FROM ps),
curve AS (SELECT threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp::DOUBLE / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp::DOUBLE / P END AS recall, pos, neg FROM cu),
tg AS (SELECT threshold, precision, recall, 'recall_target' AS rule FROM curve WHERE recall >= 0.8 ORDER BY precision DESC, threshold ASC LIMIT 1),
tf AS (SELECT threshold, precision, recall, 'best_f1' AS rule FROM curve WHERE recall IS NOT NULL
  ORDER BY 2 * precision * recall / (precision + recall + 1e-9) DESC, threshold ASC LIMIT 1),
tuned AS (SELECT * FROM tg UNION ALL SELECT * FROM tf WHERE NOT EXISTS (SELECT 1 FROM tg))
SELECT 'default' AS threshold_kind, 0.5 AS threshold, count_if(label = 0 AND score < 0.5) AS tn, count_if(label = 0 AND score >= 0.5) AS fp,
  count_if(label = 1 AND score < 0.5) AS fn, count_if(label = 1 AND score >= 0.5) AS tp FROM sc
UNION ALL SELECT 'tuned', t.threshold, count_if(label = 0 AND score < t.threshold), count_if(label = 0 AND score >= t.threshold),
  count_if(label = 1 AND score < t.threshold), count_if(label = 1 AND score >= t.threshold) FROM sc, tuned t GROUP BY t.threshold
