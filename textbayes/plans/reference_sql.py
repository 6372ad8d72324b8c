"""Reference SQL (DuckDB dialect) for the jobs' results, used to test them.

The statements run over views named after the tables (``news_docs``,
``class_catalog``, ``result_lines``, ``run_requests``).  They follow the
definitions directly — a score is the sum of one log likelihood per token
occurrence and class — so they check the factorised Spark plans independently.
"""

from __future__ import annotations


def _documents_ctes() -> str:
    return r"""
files AS (
  SELECT doc_path, modified_at, n_bytes, content, string_split(doc_path, '/') AS parts
  FROM news_docs
),
doc_rows AS (
  SELECT doc_path AS doc_id,
         parts[-3] AS split,
         url_decode(replace(parts[-2], '+', '%2B')) AS label,
         regexp_replace(content, '^\x{FEFF}', '') AS body,
         modified_at, n_bytes, content
  FROM files
  WHERE content IS NOT NULL
    AND NOT starts_with(parts[-1], '_') AND NOT starts_with(parts[-1], '.')
    AND len(parts) >= 3 AND parts[-3] IN ('train', 'test')
),
documents AS (
  SELECT doc_id, split, label, modified_at, n_bytes, content,
         CASE WHEN body = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n')
         END AS tokens
  FROM doc_rows
),
train AS (SELECT * FROM documents WHERE split = 'train'),
test AS (SELECT * FROM documents WHERE split = 'test')"""


def _model_ctes(training: str = "train", prefix: str = "") -> str:
    """Model tables over the documents of CTE ``training``, named with ``prefix``."""
    p = prefix
    return f"""
{p}occ AS (SELECT label, unnest(tokens) AS token FROM {training}),
{p}counts AS (SELECT label, token, count(*)::BIGINT AS n FROM {p}occ GROUP BY label, token),
{p}vocab AS (SELECT count(DISTINCT token)::BIGINT AS v FROM {p}occ),
{p}cls AS (
  SELECT label, count(*)::BIGINT AS n_docs, coalesce(sum(len(tokens)), 0)::BIGINT AS n_tokens
  FROM {training} GROUP BY label
),
{p}total AS (SELECT sum(n_docs)::BIGINT AS total FROM {p}cls),
{p}model_classes AS (
  SELECT label, n_docs, n_tokens, ln(n_docs / total) AS log_prior, -ln(n_tokens + v) AS log_unseen,
         v AS vocab_size, total AS total_docs
  FROM {p}cls, {p}vocab, {p}total
),
{p}lik AS (
  SELECT c.label, c.token, c.n, ln((c.n + 1) / (m.n_tokens + m.vocab_size)) AS log_lik
  FROM {p}counts c JOIN {p}model_classes m USING (label)
)"""


def _scoring_ctes(docs: str = "test", prefix: str = "", model_prefix: str = "") -> str:
    """Direct scores of the documents of CTE ``docs`` (result CTEs named with ``prefix``) against
    the model whose CTEs are named with ``model_prefix``."""
    p, mp = prefix, model_prefix
    return f"""
{p}doc_occ AS (
  SELECT doc_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM {docs}
),
{p}token_scores AS (
  SELECT o.doc_id, o.pos, o.token, m.label, coalesce(l.log_lik, m.log_unseen) AS log_lik
  FROM {p}doc_occ o CROSS JOIN {mp}model_classes m
  LEFT JOIN {mp}lik l ON l.label = m.label AND l.token = o.token
),
{p}scores AS (
  SELECT t.doc_id, t.label, m.log_prior + sum(t.log_lik) AS score
  FROM {p}token_scores t JOIN {mp}model_classes m USING (label)
  GROUP BY t.doc_id, t.label, m.log_prior
),
{p}ranked AS (
  SELECT doc_id, label, score,
         row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, label) AS rank
  FROM {p}scores
),
{p}best AS (SELECT doc_id, label AS prediction FROM {p}ranked WHERE rank = 1)"""


DOCUMENTS = "WITH" + _documents_ctes()
MODEL = DOCUMENTS + "," + _model_ctes()
HOLDOUT = MODEL + "," + _scoring_ctes() + """,
preds AS (SELECT t.doc_id, t.label, b.prediction FROM test t JOIN best b USING (doc_id))"""


def _confusion(positive: str, strict: bool) -> str:
    if strict:
        tn, fp = "label <> '{p}' AND prediction = label", "label <> '{p}' AND prediction <> label"
    else:
        tn, fp = "label <> '{p}' AND prediction <> '{p}'", "label <> '{p}' AND prediction = '{p}'"
    return (
        "count(*) FILTER (WHERE label = '{p}' AND prediction = '{p}')::BIGINT AS tp, "
        "count(*) FILTER (WHERE label = '{p}' AND prediction <> '{p}')::BIGINT AS fn, "
        f"count(*) FILTER (WHERE {tn})::BIGINT AS tn, "
        f"count(*) FILTER (WHERE {fp})::BIGINT AS fp"
    ).format(p=positive)


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) <> 0 THEN ({num})::DOUBLE / ({den}) END"


SCAN_DOCUMENTS_SQL = DOCUMENTS + "\nSELECT doc_id, split, label, tokens FROM documents"
LIST_DOCUMENTS_SQL = DOCUMENTS + "\nSELECT doc_id, split, label FROM documents"
LABEL_FROM_PATH_SQL = """
SELECT doc_path, url_decode(replace(string_split(doc_path, '/')[-2], '+', '%2B')) AS label FROM news_docs"""
TRUNCATE_AT_BLANK_SQL = DOCUMENTS + """,
cut AS (SELECT doc_id, tokens, list_position(list_append(tokens, ''), '') - 1 AS keep FROM test)
SELECT doc_id, list_slice(tokens, 1, keep) AS tokens, (len(tokens) - keep)::BIGINT AS n_dropped FROM cut"""

CLASS_TOKEN_TOTALS_SQL = MODEL + "\nSELECT label, n_tokens FROM cls"
VOCABULARY_SQL = MODEL + "\nSELECT DISTINCT token FROM occ"
VOCABULARY_SIZE_SQL = MODEL + "\nSELECT v AS vocab_size FROM vocab"
TOKEN_CLASS_COUNTS_SQL = MODEL + "\nSELECT label, token, n FROM counts"
CLASS_DOC_COUNTS_SQL = MODEL + "\nSELECT label, n_docs FROM cls"
TOTAL_DOC_COUNT_SQL = MODEL + "\nSELECT total AS total_docs FROM total"
LOG_PRIORS_SQL = MODEL + "\nSELECT label, log_prior FROM model_classes"
LOG_LIKELIHOODS_SQL = MODEL + "\nSELECT label, token, log_lik FROM lik"
UNSEEN_LOG_LIKELIHOODS_SQL = MODEL + "\nSELECT label, log_unseen FROM model_classes"
TRAIN_MODEL_SQL = MODEL + """
SELECT label, n_docs, n_tokens, log_prior, log_unseen, vocab_size, total_docs FROM model_classes"""
TOKEN_DOCUMENT_FREQUENCY_SQL = DOCUMENTS + """
SELECT label, token, count(*)::BIGINT AS n_docs
FROM (SELECT DISTINCT doc_id, label, token FROM (SELECT doc_id, label, unnest(tokens) AS token FROM train))
GROUP BY label, token"""
VOCABULARY_CLASS_SPREAD_SQL = MODEL + """
SELECT k::INTEGER AS k, count(*)::BIGINT AS n_tokens
FROM (SELECT token, count(*) AS k FROM counts GROUP BY token) GROUP BY k"""
TOP_TOKENS_PER_CLASS_SQL = MODEL + """
SELECT label, rank::INTEGER AS rank, token, n FROM (
  SELECT label, token, n, row_number() OVER (PARTITION BY label ORDER BY n DESC, token) AS rank FROM counts
) WHERE rank <= 10"""
DISCRIMINATIVE_TOKENS_SQL = MODEL + """,
per_token AS (SELECT token, sum(n) AS n_all FROM counts GROUP BY token),
corpus AS (SELECT sum(n_tokens) AS t_all, any_value(vocab_size) AS v FROM model_classes),
llr AS (
  SELECT c.label, c.token,
         ln(((c.n + 1)::DOUBLE * (corpus.t_all - m.n_tokens + corpus.v)::DOUBLE)
            / ((m.n_tokens + corpus.v)::DOUBLE * (p.n_all - c.n + 1)::DOUBLE)) AS llr
  FROM counts c JOIN per_token p USING (token) JOIN model_classes m USING (label), corpus
)
SELECT label, rank::INTEGER AS rank, token, llr FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY llr DESC, token) AS rank FROM llr
) WHERE rank <= 10"""
CORPUS_PROFILE_SQL = DOCUMENTS + """,
tok AS (
  SELECT split, label, count(DISTINCT token)::BIGINT AS n_distinct_tokens
  FROM (SELECT split, label, unnest(tokens) AS token FROM documents) GROUP BY split, label
),
per AS (
  SELECT split, label, count(*)::BIGINT AS n_docs,
         count(*) FILTER (WHERE len(tokens) = 0)::BIGINT AS n_empty,
         sum(len(tokens))::BIGINT AS n_tokens, min(len(tokens))::BIGINT AS min_tokens,
         max(len(tokens))::BIGINT AS max_tokens, sum(n_bytes)::BIGINT AS n_bytes,
         count(DISTINCT content)::BIGINT AS n_distinct_contents
  FROM documents GROUP BY split, label
)
SELECT split, label, n_docs, n_empty, n_tokens, min_tokens, max_tokens, n_tokens / n_docs AS mean_tokens,
       coalesce(n_distinct_tokens, 0)::BIGINT AS n_distinct_tokens, n_bytes, n_distinct_contents
FROM per LEFT JOIN tok USING (split, label)"""
CORPUS_VALIDATION_REPORT_SQL = DOCUMENTS + r""",
flags AS (
  SELECT f.doc_path,
         starts_with(f.parts[-1], '_') OR starts_with(f.parts[-1], '.') AS helper,
         NOT coalesce(len(f.parts) >= 3 AND f.parts[-3] IN ('train', 'test'), false) AS bad_layout,
         f.content IS NULL AS unreadable,
         d.label, d.tokens, c.label IS NOT NULL AS known
  FROM files f
  LEFT JOIN documents d ON d.doc_id = f.doc_path
  LEFT JOIN class_catalog c ON c.label = d.label
)
SELECT doc_path, 'helper_file' AS issue FROM flags WHERE helper
UNION ALL SELECT doc_path, 'bad_layout' FROM flags WHERE bad_layout
UNION ALL SELECT doc_path, 'unreadable' FROM flags WHERE unreadable
UNION ALL SELECT doc_path, 'unknown_class' FROM flags WHERE tokens IS NOT NULL AND NOT known
UNION ALL SELECT doc_path, 'empty_document' FROM flags WHERE tokens IS NOT NULL AND len(tokens) = 0"""
INGEST_DOCUMENT_FILES_SQL = DOCUMENTS + """
SELECT doc_id, split, label, tokens, len(tokens)::BIGINT AS n_tokens, modified_at FROM documents"""

TOKEN_SCORES_SQL = HOLDOUT + "\nSELECT doc_id, pos::INTEGER AS pos, token, label, log_lik FROM token_scores"
DOCUMENT_SCORES_SQL = HOLDOUT + "\nSELECT doc_id, label, score FROM scores"
PREDICT_SQL = HOLDOUT + "\nSELECT doc_id, prediction FROM best"
TRAIN_AND_PREDICT_SQL = HOLDOUT + "\nSELECT doc_id, label, prediction FROM preds"
CLASS_POSTERIORS_SQL = HOLDOUT + """
SELECT doc_id, label, e / sum(e) OVER (PARTITION BY doc_id) AS posterior
FROM (SELECT doc_id, label, exp(score - max(score) OVER (PARTITION BY doc_id)) AS e FROM scores)"""
TOP_K_CLASSES_SQL = HOLDOUT + "\nSELECT doc_id, rank::INTEGER AS rank, label, score FROM ranked WHERE rank <= 3"
_MARGIN = HOLDOUT + """,
margins AS (
  SELECT doc_id,
         max(label) FILTER (WHERE rank = 1) AS prediction,
         max(label) FILTER (WHERE rank = 2) AS runner_up,
         max(score) FILTER (WHERE rank = 1) - max(score) FILTER (WHERE rank = 2) AS margin
  FROM ranked WHERE rank <= 2 GROUP BY doc_id
)"""
PREDICTION_MARGIN_SQL = _MARGIN + "\nSELECT doc_id, prediction, runner_up, margin FROM margins"
LOW_CONFIDENCE_DOCUMENTS_SQL = _MARGIN + "\nSELECT doc_id, prediction, runner_up, margin FROM margins WHERE margin < 1.0"
MISCLASSIFIED_DOCUMENTS_SQL = HOLDOUT + """
SELECT p.doc_id, p.label, p.prediction, sb.score - sl.score AS gap
FROM preds p JOIN scores sb ON sb.doc_id = p.doc_id AND sb.label = p.prediction
LEFT JOIN scores sl ON sl.doc_id = p.doc_id AND sl.label = p.label
WHERE p.prediction <> p.label"""
SUSPECT_TRAINING_LABELS_SQL = MODEL + "," + _scoring_ctes("train", "tr_") + """
SELECT t.doc_id, t.label, b.prediction, sb.score - sl.score AS gap
FROM train t JOIN tr_best b USING (doc_id)
JOIN tr_scores sb ON sb.doc_id = t.doc_id AND sb.label = b.prediction
LEFT JOIN tr_scores sl ON sl.doc_id = t.doc_id AND sl.label = t.label
WHERE b.prediction <> t.label"""
TRAIN_AND_PREDICT_PARITY_SQL = MODEL + """,
cut_test AS (
  SELECT doc_id, label, list_slice(tokens, 1, list_position(list_append(tokens, ''), '') - 1) AS tokens FROM test
),""" + _scoring_ctes("cut_test") + "\nSELECT doc_id, prediction FROM best"
TRAIN_ACTIVE_CLASSES_SQL = DOCUMENTS + """,
active_train AS (
  SELECT * FROM train WHERE label IN (SELECT label FROM class_catalog WHERE active)
),""" + _model_ctes("active_train") + "," + _scoring_ctes() + """
SELECT t.doc_id, t.label, b.prediction FROM test t JOIN best b USING (doc_id)"""
OOV_RATES_SQL = MODEL + """,
test_occ AS (SELECT doc_id, unnest(tokens) AS token FROM test),
oov AS (
  SELECT doc_id, count(*) AS n_oov FROM test_occ
  WHERE token NOT IN (SELECT token FROM occ) GROUP BY doc_id
)
SELECT t.doc_id, len(t.tokens)::BIGINT AS n_tokens, coalesce(o.n_oov, 0)::BIGINT AS n_oov,
       CASE WHEN len(t.tokens) > 0 THEN coalesce(o.n_oov, 0) / len(t.tokens) END AS oov_rate
FROM test t LEFT JOIN oov o USING (doc_id)"""
PER_CLASS_OOV_RATES_SQL = MODEL + """,
test_occ AS (SELECT label, unnest(tokens) AS token FROM test),
oov AS (SELECT label, count(*) AS n_oov FROM test_occ WHERE token NOT IN (SELECT token FROM occ) GROUP BY label)
SELECT t.label, sum(len(t.tokens))::BIGINT AS n_tokens, coalesce(any_value(o.n_oov), 0)::BIGINT AS n_oov,
       CASE WHEN sum(len(t.tokens)) > 0 THEN coalesce(any_value(o.n_oov), 0) / sum(len(t.tokens)) END AS oov_rate
FROM test t LEFT JOIN oov o USING (label) GROUP BY t.label"""
OOV_TOKEN_COUNTS_SQL = MODEL + """,
test_occ AS (SELECT doc_id, unnest(tokens) AS token FROM test)
SELECT token, count(*)::BIGINT AS n, count(DISTINCT doc_id)::BIGINT AS n_docs FROM test_occ
WHERE token NOT IN (SELECT token FROM occ) GROUP BY token"""
_FOLD_COUNTS = DOCUMENTS + r""",
folded AS (
  SELECT *, CASE WHEN regexp_extract(string_split(doc_id, '/')[-1], '^([0-9]+)', 1) = '' THEN 0
                 ELSE (regexp_extract(string_split(doc_id, '/')[-1], '^([0-9]+)', 1)::HUGEINT % 5)::INTEGER
            END AS fold
  FROM train
),
folds AS (SELECT range::INTEGER AS fold FROM range(5)),
fold_train AS (SELECT f.fold, d.label, d.tokens FROM folds f JOIN folded d ON d.fold <> f.fold),
f_occ AS (SELECT fold, label, unnest(tokens) AS token FROM fold_train),
f_counts AS (SELECT fold, label, token, count(*) AS n FROM f_occ GROUP BY ALL),
f_vocab AS (SELECT fold, count(DISTINCT token) AS v FROM f_occ GROUP BY fold),
f_cls AS (SELECT fold, label, count(*) AS n_docs, sum(len(tokens)) AS n_tokens FROM fold_train GROUP BY ALL),
f_total AS (SELECT fold, sum(n_docs) AS total FROM f_cls GROUP BY fold),"""
CROSS_VALIDATE_K_FOLD_SQL = _FOLD_COUNTS + r"""
f_classes AS (
  SELECT fold, label, ln(n_docs / total) AS log_prior, -ln(n_tokens + v) AS log_unseen, n_tokens + v AS den
  FROM f_cls JOIN f_vocab USING (fold) JOIN f_total USING (fold)
),
f_lik AS (
  SELECT c.fold, c.label, c.token, ln((c.n + 1) / m.den) AS log_lik FROM f_counts c JOIN f_classes m USING (fold, label)
),
h_occ AS (SELECT fold, doc_id, unnest(tokens) AS token FROM folded),
h_scores AS (
  SELECT o.fold, o.doc_id, m.label, m.log_prior + sum(coalesce(l.log_lik, m.log_unseen)) AS score
  FROM h_occ o JOIN f_classes m ON m.fold = o.fold
  LEFT JOIN f_lik l ON l.fold = o.fold AND l.label = m.label AND l.token = o.token
  GROUP BY o.fold, o.doc_id, m.label, m.log_prior
),
h_best AS (
  SELECT fold, doc_id, label AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY fold, doc_id ORDER BY score DESC, label) AS r FROM h_scores
  ) WHERE r = 1
),
h_preds AS (SELECT d.fold, d.label, b.prediction FROM folded d JOIN h_best b USING (fold, doc_id)),
sizes AS (SELECT fold, count(*)::BIGINT AS n_docs FROM folded GROUP BY fold),
acc AS (
  SELECT fold, count(*)::BIGINT AS n_predicted, count(*) FILTER (WHERE label = prediction)::BIGINT AS n_correct
  FROM h_preds GROUP BY fold
)
SELECT s.fold, s.n_docs, coalesce(a.n_predicted, 0)::BIGINT AS n_predicted,
       coalesce(a.n_correct, 0)::BIGINT AS n_correct,
       CASE WHEN a.n_predicted > 0 THEN a.n_correct / a.n_predicted END AS accuracy
FROM sizes s LEFT JOIN acc a USING (fold)"""
TUNE_SMOOTHING_SQL = _FOLD_COUNTS + r"""
alphas AS (SELECT unnest([0.01, 0.1, 0.5, 1, 2]::DOUBLE[]) AS alpha),
a_classes AS (
  SELECT alpha, fold, label, ln(n_docs / total) AS log_prior, n_tokens + alpha * v AS den
  FROM f_cls JOIN f_vocab USING (fold) JOIN f_total USING (fold), alphas
),
h_occ AS (SELECT fold, doc_id, unnest(tokens) AS token FROM folded),
h_scores AS (
  SELECT m.alpha, o.fold, o.doc_id, m.label,
         round(m.log_prior + sum(ln((coalesce(c.n, 0) + m.alpha) / m.den)), 9) AS score
  FROM h_occ o JOIN a_classes m ON m.fold = o.fold
  LEFT JOIN f_counts c ON c.fold = o.fold AND c.label = m.label AND c.token = o.token
  GROUP BY m.alpha, o.fold, o.doc_id, m.label, m.log_prior
),
h_best AS (
  SELECT alpha, doc_id, label AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY alpha, doc_id ORDER BY score DESC, label) AS r FROM h_scores
  ) WHERE r = 1
),
acc AS (
  SELECT alpha, count(b.doc_id)::BIGINT AS n_predicted, count(*) FILTER (WHERE d.label = b.prediction)::BIGINT AS n_correct
  FROM alphas LEFT JOIN h_best b USING (alpha) LEFT JOIN folded d USING (doc_id)
  GROUP BY alpha
)
SELECT alpha, n_predicted, n_correct, CASE WHEN n_predicted > 0 THEN n_correct / n_predicted END AS accuracy,
       row_number() OVER (ORDER BY n_correct DESC, alpha) = 1 AS best
FROM acc"""

_POSITIVE = "VALM"
CONFUSION_COUNTS_SQL = HOLDOUT + f"\nSELECT {_confusion(_POSITIVE, False)} FROM preds"
CONFUSION_COUNTS_STRICT_SQL = HOLDOUT + f"\nSELECT {_confusion(_POSITIVE, True)} FROM preds"
_CELLS = HOLDOUT + f",\ncells AS (SELECT {_confusion(_POSITIVE, False)} FROM preds)"
PRECISION_RECALL_F1_SQL = _CELLS + f"""
SELECT {_ratio('tp', 'tp + fp')} AS precision, {_ratio('tp', 'tp + fn')} AS recall,
       {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1 FROM cells"""
CONFUSION_MATRIX_SQL = HOLDOUT + "\nSELECT label, prediction, count(*)::BIGINT AS n FROM preds GROUP BY ALL"
_PER_CLASS = HOLDOUT + f""",
classes_seen AS (SELECT label AS cls FROM preds UNION SELECT prediction FROM preds),
per_class AS (
  SELECT cls AS label,
         count(*) FILTER (WHERE p.label = cls AND p.prediction = cls)::BIGINT AS tp,
         count(*) FILTER (WHERE p.label <> cls AND p.prediction = cls)::BIGINT AS fp,
         count(*) FILTER (WHERE p.label = cls AND p.prediction <> cls)::BIGINT AS fn
  FROM classes_seen, preds p GROUP BY cls
),
per_class_metrics AS (
  SELECT label, tp, fp, fn, (tp + fn)::BIGINT AS support,
         {_ratio('tp', 'tp + fp')} AS precision, {_ratio('tp', 'tp + fn')} AS recall,
         {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1
  FROM per_class
)"""
PER_CLASS_METRICS_SQL = _PER_CLASS + "\nSELECT * FROM per_class_metrics"
AVERAGED_F1_SQL = _PER_CLASS + f"""
SELECT avg(coalesce(precision, 0)) AS macro_precision, avg(coalesce(recall, 0)) AS macro_recall,
       avg(coalesce(f1, 0)) AS macro_f1,
       {_ratio('sum(coalesce(f1, 0) * support)', 'sum(support)')} AS weighted_f1,
       {_ratio('2 * sum(tp)', '2 * sum(tp) + sum(fp) + sum(fn)')} AS micro_f1
FROM per_class_metrics"""
_ACCURACY = "count(*)::BIGINT AS n_docs, count(*) FILTER (WHERE label = prediction)::BIGINT AS n_correct, " + _ratio(
    "count(*) FILTER (WHERE label = prediction)", "count(*)"
) + " AS accuracy"
ACCURACY_SQL = HOLDOUT + f"\nSELECT {_ACCURACY} FROM preds"
ACCURACY_BY_REGION_SQL = HOLDOUT + f"""
SELECT c.region, {_ACCURACY.replace('label', 'p.label')}
FROM preds p LEFT JOIN class_catalog c ON c.label = p.label GROUP BY c.region"""
ACCURACY_BY_MONTH_SQL = HOLDOUT + f"""
SELECT date_trunc('month', timezone('UTC', t.modified_at))::DATE AS month, {_ACCURACY.replace('label', 'p.label')}
FROM preds p JOIN test t USING (doc_id) GROUP BY ALL"""
EVALUATE_HOLDOUT_SQL = HOLDOUT + f""",
cells AS (SELECT {_confusion(_POSITIVE, False)} FROM preds)
SELECT (SELECT count(*) FROM test)::BIGINT AS n_test, (SELECT count(*) FROM preds)::BIGINT AS n_predicted,
       (SELECT accuracy FROM (SELECT {_ACCURACY} FROM preds)) AS accuracy,
       tp, fn, tn, fp,
       {_ratio('tp', 'tp + fp')} AS precision, {_ratio('tp', 'tp + fn')} AS recall,
       {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1
FROM cells"""

_RESULT_LINES = r"""WITH
cleaned AS (
  SELECT file_path, regexp_replace(line, '\r\z', '') AS line,
         CASE WHEN strpos(file_path, '/result/') > 0
              THEN substr(file_path, 1, strpos(file_path, '/result/') - 1) ELSE file_path END AS run,
         string_split(file_path, '/')[-2] AS output
  FROM result_lines
),
lines AS (
  SELECT file_path, run, output, line,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END AS value,
         len(string_split(line, chr(9))) - 1 AS n_tabs
  FROM cleaned
)"""

SCAN_KEY_VALUES_SQL = _RESULT_LINES + """
SELECT file_path, output, key, value,
       CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS count
FROM lines"""

TOKEN_LABEL_KEY_SQL = _RESULT_LINES + """,
class_keys AS (SELECT run, list(DISTINCT key) AS keys FROM lines WHERE output = 'country_count' GROUP BY run),
token_lines AS (
  SELECT l.run, l.key, string_split(l.key, '_') AS parts, c.keys
  FROM lines l LEFT JOIN class_keys c USING (run)
  WHERE l.output = 'word_country_count' AND l.n_tabs >= 1
)
SELECT run, key,
       CASE WHEN len(parts) > 1 THEN array_to_string(parts[:len(parts) - 1], '_') END AS token,
       parts[len(parts)] AS label,
       coalesce(len(list_filter(range(2, len(parts)),
                lambda s: list_contains(keys, array_to_string(parts[s:], '_')))) > 0, false) AS ambiguous
FROM token_lines"""

_IMPORTED = _RESULT_LINES + """,
class_rows AS (
  SELECT DISTINCT run, key AS label, TRY_CAST(value AS BIGINT) AS n_docs FROM lines
  WHERE output = 'country_count' AND n_tabs = 1 AND regexp_full_match(value, '[0-9]+')
    AND TRY_CAST(value AS BIGINT) IS NOT NULL
),
imported_classes AS (
  SELECT * FROM class_rows
  WHERE (run, label) IN (SELECT (run, label) FROM class_rows GROUP BY run, label HAVING count(*) = 1)
),
class_lists AS (SELECT run, list(label) AS labels FROM imported_classes GROUP BY run),
token_lines AS (
  SELECT DISTINCT run, line, key, n_tabs,
         CASE WHEN regexp_full_match(value, '[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS n
  FROM lines WHERE output = 'word_country_count'
),
versions AS (
  SELECT run, key, count(DISTINCT n) AS v FROM token_lines WHERE n_tabs = 1 AND n IS NOT NULL GROUP BY run, key
),
parsed AS (
  SELECT t.run, t.key, t.n, t.n_tabs, versions.v, string_split(t.key, '_') AS parts,
         list_min(list_filter(range(2, len(string_split(t.key, '_')) + 1),
                  lambda s: list_contains(cl.labels, array_to_string(string_split(t.key, '_')[s:], '_')))) AS start
  FROM token_lines t LEFT JOIN versions USING (run, key) LEFT JOIN class_lists cl USING (run)
),
imported_tokens AS (
  SELECT run, array_to_string(parts[start:], '_') AS label, array_to_string(parts[:start - 1], '_') AS token, n
  FROM parsed WHERE n_tabs = 1 AND n IS NOT NULL AND coalesce(v, 0) <= 1 AND start IS NOT NULL
)"""

IMPORT_MODEL_TEXT_SQL = _IMPORTED + "\nSELECT run, label, token, n FROM imported_tokens"

SAVED_MODEL_SUMMARY_SQL = _IMPORTED + """,
per_class AS (SELECT run, label, sum(n) AS n_tokens, count(*) AS n_distinct FROM imported_tokens GROUP BY ALL),
vocab AS (SELECT run, count(DISTINCT token) AS v FROM imported_tokens GROUP BY run)
SELECT c.run, c.label, c.n_docs, coalesce(p.n_tokens, 0)::BIGINT AS n_tokens,
       coalesce(p.n_distinct, 0)::BIGINT AS n_distinct, coalesce(v.v, 0)::BIGINT AS vocab_size
FROM imported_classes c LEFT JOIN per_class p USING (run, label) LEFT JOIN vocab v USING (run)"""

_SAVED_PREDICTIONS = """,
saved_preds AS (
  SELECT run, key AS uri, value AS prediction,
         url_decode(replace(string_split(key, '/')[-2], '+', '%2B')) AS label,
         url_decode(replace(string_split(key, '/')[-2], '+', '%2B')) || '/'
           || url_decode(replace(string_split(key, '/')[-1], '+', '%2B')) AS doc_key
  FROM lines WHERE output = 'country_predict' AND n_tabs >= 1
)"""

EVALUATE_SAVED_PREDICTIONS_SQL = _RESULT_LINES + _SAVED_PREDICTIONS + f""",
cells AS (SELECT run, {_confusion(_POSITIVE, False)} FROM saved_preds GROUP BY run)
SELECT run, tp, fn, tn, fp, {_ratio('tp', 'tp + fp')} AS precision, {_ratio('tp', 'tp + fn')} AS recall,
       {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1
FROM cells"""

_HOLDOUT_TAIL = HOLDOUT[len("WITH"):]

PREDICTION_AGREEMENT_SQL = _RESULT_LINES + _SAVED_PREDICTIONS + "," + _HOLDOUT_TAIL + """,
new_preds AS (
  SELECT url_decode(replace(string_split(doc_id, '/')[-2], '+', '%2B')) || '/'
           || url_decode(replace(string_split(doc_id, '/')[-1], '+', '%2B')) AS doc_key,
         prediction AS new_prediction
  FROM preds
),
old AS (SELECT DISTINCT run, doc_key, prediction AS saved_prediction FROM saved_preds)
SELECT run, doc_key, saved_prediction, new_prediction, saved_prediction = new_prediction AS agree
FROM old JOIN new_preds USING (doc_key)"""

PREDICT_NEW_DOCUMENTS_SQL = _RESULT_LINES + _SAVED_PREDICTIONS + "," + _HOLDOUT_TAIL + """
SELECT doc_id, prediction FROM preds
WHERE url_decode(replace(string_split(doc_id, '/')[-2], '+', '%2B')) || '/'
        || url_decode(replace(string_split(doc_id, '/')[-1], '+', '%2B'))
      NOT IN (SELECT doc_key FROM saved_preds)"""

UPDATE_MODEL_COUNTS_SQL = _IMPORTED + "," + _documents_ctes() + "," + _model_ctes() + """,
saved_sum AS (SELECT label, token, sum(n) AS n FROM imported_tokens GROUP BY label, token)
SELECT label, token, (coalesce(s.n, 0) + coalesce(c.n, 0))::BIGINT AS n
FROM saved_sum s FULL OUTER JOIN counts c USING (label, token)"""

PREDICT_WITH_SAVED_MODEL_SQL = _IMPORTED + "," + _documents_ctes() + """,
sm_classes AS (
  SELECT c.run, c.label, c.n_docs, coalesce(t.n_tokens, 0) AS n_tokens, v.v,
         sum(c.n_docs) OVER (PARTITION BY c.run) AS total
  FROM imported_classes c
  LEFT JOIN (SELECT run, label, sum(n) AS n_tokens FROM imported_tokens GROUP BY ALL) t USING (run, label)
  LEFT JOIN (SELECT run, count(DISTINCT token) AS v FROM imported_tokens GROUP BY run) v USING (run)
),
sm_model AS (
  SELECT run, label, ln(n_docs / total) AS log_prior, -ln(n_tokens + v) AS log_unseen, n_tokens + v AS den
  FROM sm_classes
),
sm_lik AS (
  SELECT t.run, t.label, t.token, ln((t.n + 1) / m.den) AS log_lik
  FROM imported_tokens t JOIN sm_model m USING (run, label)
),
t_occ AS (SELECT doc_id, unnest(tokens) AS token FROM test),
sm_scores AS (
  SELECT m.run, o.doc_id, m.label, m.log_prior + sum(coalesce(l.log_lik, m.log_unseen)) AS score
  FROM t_occ o CROSS JOIN sm_model m
  LEFT JOIN sm_lik l ON l.run = m.run AND l.label = m.label AND l.token = o.token
  GROUP BY m.run, o.doc_id, m.label, m.log_prior
)
SELECT run, doc_id, label AS prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY run, doc_id ORDER BY score DESC, label) AS r FROM sm_scores
) WHERE r = 1"""

WRITE_KEY_VALUES_SQL = MODEL + r"""
SELECT token || '_' || label || chr(9) || n::VARCHAR AS line FROM counts
WHERE NOT regexp_matches(label, '[\t\r\n_]') AND NOT regexp_matches(token, '[\t\r\n]')"""

EXPORT_PREDICTIONS_TEXT_SQL = HOLDOUT + r"""
SELECT doc_id || chr(9) || prediction AS line FROM preds
WHERE NOT regexp_matches(doc_id, '[\t\r\n]') AND NOT regexp_matches(prediction, '[\t\r\n]')"""

MERGE_BY_CLASS_SQL = DOCUMENTS + """
SELECT label, doc_id, pos::INTEGER AS pos, token
FROM (SELECT label, doc_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM train)"""

SCAN_CLASS_FILES_SQL = DOCUMENTS + "\nSELECT label, unnest(tokens) AS token FROM train"

BATCH_RUNS_SQL = DOCUMENTS + r""",
req AS (SELECT DISTINCT * FROM run_requests),
docs_dir AS (SELECT *, regexp_extract(doc_id, '^(.*)/[^/]*$', 1) AS dir FROM documents),
listed AS (SELECT run_id, unnest(list_distinct(list_concat(train_dirs, test_dirs))) AS dir FROM req),
empty AS (
  SELECT run_id, count(*) FILTER (WHERE dir NOT IN (SELECT dir FROM docs_dir)) AS n_empty FROM listed GROUP BY run_id
),
claimed AS (
  SELECT run_id, row_number() OVER (PARTITION BY output_dir ORDER BY submitted_at, run_id) > 1 AS claimed FROM req
),
status AS (
  SELECT r.run_id, CASE WHEN coalesce(e.n_empty, 0) > 0 OR c.claimed THEN 'failed' ELSE 'done' END AS status
  FROM req r LEFT JOIN empty e USING (run_id) JOIN claimed c USING (run_id)
),
done AS (SELECT r.* FROM req r JOIN status s USING (run_id) WHERE s.status = 'done'),
tr AS (
  SELECT d.run_id, x.doc_id, x.label, x.tokens
  FROM (SELECT run_id, unnest(train_dirs) AS dir FROM done) d JOIN docs_dir x USING (dir)
),
te AS (
  SELECT d.run_id, x.doc_id, x.label, x.tokens
  FROM (SELECT DISTINCT run_id, unnest(test_dirs) AS dir FROM done) d JOIN docs_dir x USING (dir)
),
b_occ AS (SELECT run_id, label, unnest(tokens) AS token FROM tr),
b_counts AS (SELECT run_id, label, token, count(*) AS n FROM b_occ GROUP BY run_id, label, token),
b_vocab AS (SELECT run_id, count(DISTINCT token) AS v FROM b_occ GROUP BY run_id),
b_cls AS (SELECT run_id, label, count(*) AS n_docs, sum(len(tokens)) AS n_tokens FROM tr GROUP BY run_id, label),
b_model AS (
  SELECT run_id, label, ln(n_docs / sum(n_docs) OVER (PARTITION BY run_id)) AS log_prior,
         -ln(n_tokens + v) AS log_unseen, n_tokens + v AS den
  FROM b_cls JOIN b_vocab USING (run_id)
),
b_lik AS (
  SELECT c.run_id, c.label, c.token, ln((c.n + 1) / m.den) AS log_lik FROM b_counts c JOIN b_model m USING (run_id, label)
),
t_occ AS (SELECT run_id, doc_id, unnest(tokens) AS token FROM te),
b_scores AS (
  SELECT o.run_id, o.doc_id, m.label, m.log_prior + sum(coalesce(l.log_lik, m.log_unseen)) AS score
  FROM t_occ o JOIN b_model m ON m.run_id = o.run_id
  LEFT JOIN b_lik l ON l.run_id = o.run_id AND l.label = m.label AND l.token = o.token
  GROUP BY o.run_id, o.doc_id, m.label, m.log_prior
),
b_best AS (
  SELECT run_id, doc_id, label AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, doc_id ORDER BY score DESC, label) AS r FROM b_scores
  ) WHERE r = 1
),
b_preds AS (SELECT te.run_id, te.label, b.prediction FROM te JOIN b_best b USING (run_id, doc_id)),
quality AS (
  SELECT p.run_id, d.positive_label,
         count(*) FILTER (WHERE p.label = p.prediction) / count(*) AS accuracy,
         count(*) FILTER (WHERE p.label = d.positive_label AND p.prediction = d.positive_label) AS tp,
         count(*) FILTER (WHERE p.label <> d.positive_label AND p.prediction = d.positive_label) AS fp,
         count(*) FILTER (WHERE p.label = d.positive_label AND p.prediction <> d.positive_label) AS fn
  FROM b_preds p JOIN done d USING (run_id) GROUP BY p.run_id, d.positive_label
),
n_train AS (SELECT run_id, count(*) AS n FROM tr GROUP BY run_id),
n_test AS (SELECT run_id, count(*) AS n FROM te GROUP BY run_id)
SELECT s.run_id, s.status,
       CASE WHEN s.status = 'done' THEN coalesce(a.n, 0) END::BIGINT AS n_train,
       CASE WHEN s.status = 'done' THEN coalesce(b.n, 0) END::BIGINT AS n_test,
       CASE WHEN s.status = 'done' THEN q.accuracy END AS accuracy,
       CASE WHEN s.status = 'done' AND q.positive_label IS NOT NULL AND 2 * q.tp + q.fp + q.fn > 0
            THEN 2 * q.tp / (2 * q.tp + q.fp + q.fn) END AS f1
FROM status s LEFT JOIN n_train a USING (run_id) LEFT JOIN n_test b USING (run_id) LEFT JOIN quality q USING (run_id)"""

STREAM_INGEST_DOCUMENTS_SQL = INGEST_DOCUMENT_FILES_SQL
STREAM_CLASSIFY_ARRIVALS_SQL = HOLDOUT + """
SELECT p.doc_id, t.modified_at, p.prediction FROM preds p JOIN test t USING (doc_id)"""
STREAM_HOURLY_CLASS_COUNTS_SQL = HOLDOUT + """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', t.modified_at))) AS window_start, p.prediction,
       count(*)::BIGINT AS n_docs
FROM preds p JOIN test t USING (doc_id) GROUP BY ALL"""

TRAIN_TEST_OVERLAP_SQL = DOCUMENTS + """,
train_contents AS (
  SELECT content, count(*)::BIGINT AS n_train_copies, list_sort(list(DISTINCT label)) AS train_labels
  FROM train GROUP BY content
)
SELECT t.doc_id, t.label, c.n_train_copies, c.train_labels FROM test t JOIN train_contents c USING (content)"""

DUPLICATE_CONTENT_GROUPS_SQL = DOCUMENTS + """
SELECT sha256(content) AS content_sha256, count(*)::BIGINT AS n_files,
       len(list_distinct(list(label)))::BIGINT AS n_labels,
       list_sort(list_distinct(list(label))) AS labels, list_sort(list_distinct(list(split))) AS splits
FROM documents GROUP BY content HAVING count(*) > 1"""

POSTERIOR_CALIBRATION_SQL = HOLDOUT + """,
post AS (
  SELECT doc_id, label, e / sum(e) OVER (PARTITION BY doc_id) AS posterior
  FROM (SELECT doc_id, label, exp(score - max(score) OVER (PARTITION BY doc_id)) AS e FROM scores)
),
win AS (
  SELECT doc_id, label AS prediction, posterior FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY posterior DESC, label) AS r FROM post
  ) WHERE r = 1
)
SELECT least(floor(w.posterior * 10), 9) / 10 AS bin, count(*)::BIGINT AS n_docs,
       count(*) FILTER (WHERE t.label = w.prediction)::BIGINT AS n_correct,
       count(*) FILTER (WHERE t.label = w.prediction) / count(*) AS accuracy,
       avg(w.posterior) AS mean_posterior
FROM win w JOIN test t USING (doc_id) GROUP BY ALL"""

EXPLAIN_PREDICTIONS_SQL = _MARGIN + """,
token_weights AS (
  SELECT b.doc_id, m.prediction, m.runner_up, b.token, count(*)::BIGINT AS tf,
         round(count(*) * any_value(b.log_lik - r.log_lik), 9) AS weight
  FROM margins m
  JOIN token_scores b ON b.doc_id = m.doc_id AND b.label = m.prediction
  JOIN token_scores r ON r.doc_id = m.doc_id AND r.label = m.runner_up AND r.pos = b.pos
  GROUP BY ALL
),
deciding AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY weight DESC, token) AS rank
  FROM token_weights WHERE weight > 0
)
SELECT doc_id, rank::INTEGER AS rank, prediction, runner_up, token, tf, weight FROM deciding WHERE rank <= 10"""

MONTHLY_RETRAINING_BACKTEST_SQL = DOCUMENTS + """,
dated AS (SELECT *, date_trunc('month', timezone('UTC', modified_at))::DATE AS month FROM documents),
tested AS (SELECT month, count(*)::BIGINT AS n_test FROM dated WHERE split = 'test' AND month IS NOT NULL GROUP BY month),
earlier AS (SELECT m.month, d.label, d.tokens FROM tested m JOIN dated d ON d.split = 'train' AND d.month < m.month),
occurrences AS (SELECT month, label, unnest(tokens) AS token FROM earlier),
counts AS (SELECT month, label, token, count(*) AS n FROM occurrences GROUP BY ALL),
sizes AS (SELECT month, count(*)::BIGINT AS n_train FROM earlier GROUP BY month),
vocab AS (SELECT month, count(DISTINCT token) AS v FROM occurrences GROUP BY month),
classes AS (
  SELECT month, label, ln(count(*) / any_value(n_train)) AS log_prior, sum(len(tokens)) + any_value(v) AS denominator
  FROM earlier JOIN sizes USING (month) JOIN vocab USING (month) GROUP BY month, label
),
words AS (SELECT month, doc_id, label AS own, unnest(tokens) AS token FROM dated WHERE split = 'test'),
scores AS (
  SELECT w.month, w.doc_id, w.own, c.label, any_value(c.log_prior) + sum(ln((coalesce(n, 0) + 1) / denominator)) AS score
  FROM words w JOIN classes c USING (month)
  LEFT JOIN counts k ON k.month = w.month AND k.label = c.label AND k.token = w.token
  GROUP BY ALL
),
best AS (SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, label) = 1),
results AS (
  SELECT month, count(*)::BIGINT AS n_predicted, count(*) FILTER (WHERE own = label)::BIGINT AS n_correct
  FROM best GROUP BY month
)
SELECT month, coalesce(n_train, 0) AS n_train, n_test, coalesce(n_predicted, 0) AS n_predicted,
       coalesce(n_correct, 0) AS n_correct, n_correct / n_predicted AS accuracy
FROM tested LEFT JOIN sizes USING (month) LEFT JOIN results USING (month)"""

PRUNE_VOCABULARY_SQL = HOLDOUT + """,
holding AS (
  SELECT label, token, count(DISTINCT doc_id) AS n
  FROM (SELECT doc_id, label, unnest(tokens) AS token FROM train) GROUP BY ALL
),
cells AS (
  SELECT t.token, c.n_docs AS d, coalesce(h.n, 0) AS n, t.holders, total
  FROM (SELECT token, sum(n) AS holders FROM holding GROUP BY token) t CROSS JOIN cls c CROSS JOIN total
  LEFT JOIN holding h ON h.token = t.token AND h.label = c.label
),
information AS (
  SELECT token, round(sum(
    CASE WHEN n > 0 THEN n / total * ln(total * n / (holders * d)) ELSE 0 END
    + CASE WHEN n < d THEN (d - n) / total * ln(total * (d - n) / ((total - holders) * d)) ELSE 0 END), 12) AS information
  FROM cells GROUP BY token
),
ranking AS (SELECT token, row_number() OVER (ORDER BY information DESC, token) AS rank FROM information),
sizes AS (SELECT unnest([1000, 10000, 100000])::BIGINT AS size),
kept AS (SELECT size, token FROM sizes JOIN ranking ON rank <= size),
n_kept AS (SELECT size, count(*)::BIGINT AS n_kept FROM kept GROUP BY size),
kept_counts AS (SELECT size, label, token, n FROM counts JOIN kept USING (token)),
kept_classes AS (
  SELECT k.size, m.label, m.log_prior, coalesce(sum(c.n), 0) + k.n_kept AS denominator
  FROM n_kept k CROSS JOIN model_classes m LEFT JOIN kept_counts c ON c.size = k.size AND c.label = m.label
  GROUP BY k.size, k.n_kept, m.label, m.log_prior
),
kept_scores AS (
  SELECT k.size, o.doc_id, m.label, m.log_prior + sum(ln((coalesce(c.n, 0) + 1) / m.denominator)) AS score
  FROM doc_occ o JOIN kept k USING (token) JOIN kept_classes m ON m.size = k.size
  LEFT JOIN kept_counts c ON c.size = k.size AND c.label = m.label AND c.token = o.token
  GROUP BY k.size, o.doc_id, m.label, m.log_prior
),
kept_best AS (
  SELECT size, doc_id, label AS prediction FROM kept_scores
  QUALIFY row_number() OVER (PARTITION BY size, doc_id ORDER BY round(score, 9) DESC, label) = 1
),
results AS (
  SELECT size, count(*)::BIGINT AS n_predicted, count(*) FILTER (WHERE label = prediction)::BIGINT AS n_correct
  FROM kept_best JOIN test USING (doc_id) GROUP BY size
)
SELECT size, coalesce(n_kept, 0) AS n_kept, coalesce(n_predicted, 0) AS n_predicted,
       coalesce(n_correct, 0) AS n_correct, n_correct / n_predicted AS accuracy
FROM sizes LEFT JOIN n_kept USING (size) LEFT JOIN results USING (size)"""
STREAM_TRAIN_MODEL_SQL = TRAIN_MODEL_SQL
