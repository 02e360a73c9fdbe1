"""DuckDB queries for class weights and external score evaluation metrics."""

from riskloom.plans.fragments_sql import EXTERNAL_SCORE_COLUMNS, grouped_auc_sql, cells

_RISK_SCORES = f"""(SELECT c AS scorer, target, 1 - v AS score FROM {cells("application_train", "target", EXTERNAL_SCORE_COLUMNS)})"""

CLASS_WEIGHTS = """
SELECT sk_id_curr, target, count(*) OVER () / (2 * count(*) OVER (PARTITION BY target)) AS balanced_weight,
       CASE WHEN target = 1 THEN sum(1 - target) OVER () / sum(target) OVER () ELSE 1 END AS positive_weight,
       avg(target) OVER () AS default_rate
FROM application_train
"""

ROC_AUC = f"""
SELECT scorer, count(score) FILTER (target = 1) AS n_default, count(score) FILTER (target = 0) AS n_repaid, auc
FROM {_RISK_SCORES} LEFT JOIN {grouped_auc_sql("scorer", _RISK_SCORES)} USING (scorer) GROUP BY scorer, auc
"""

ACCURACY_LOG_LOSS = f"""
SELECT scorer, count(score) AS n_rows, avg(((score > 0.5) = (target = 1))::INT) AS accuracy,
       avg(-ln(least(greatest(CASE WHEN target = 1 THEN score ELSE 1 - score END, 1e-15), 1 - 1e-15)))
           FILTER (score IS NOT NULL) AS log_loss
FROM {_RISK_SCORES} GROUP BY 1
"""
