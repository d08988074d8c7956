"""SQL fragments shared by the DuckDB queries in this package."""

from __future__ import annotations

from collections.abc import Sequence

from foldwise.queries.datasets import WORKOUT_FEATURES

RUN = "model_name, model_version"
FOLDS = "(SELECT range::INT AS fold FROM range(5))"
FEATURE_LIST = str(list(WORKOUT_FEATURES))
HAS_VALID_SCORE = "coalesce(y_true IN (0, 1) AND y_proba BETWEEN 0 AND 1, false)"
HAS_VALID_PREDICTION = "coalesce(isfinite(y_true) AND isfinite(y_pred), false)"
LATEST_SAVES = f"""(SELECT * FROM saved_models
    QUALIFY row_number() OVER (PARTITION BY {RUN}, fold ORDER BY save_id DESC) = 1)"""


def finite(name: str) -> str:
    return f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"


def complete(features: Sequence[str] = WORKOUT_FEATURES) -> str:
    return " AND ".join(f"isfinite({name}::DOUBLE)" for name in features)


def feature_value(name: str, features: Sequence[str] = WORKOUT_FEATURES) -> str:
    """Build SQL that looks up a feature by the string expression ``name``; non-finite values become null."""
    cases = " ".join(f"WHEN '{feature}' THEN {finite(feature)}" for feature in features)
    return f"(CASE {name} {cases} END)"


def sigmoid(margin: str) -> str:
    return f"1 / (1 + exp(-({margin})))"


def log_loss(label: str, score: str) -> str:
    clipped = f"least(greatest({score}, 2 ** -52), 1 - 2 ** -52)"
    return f"-ln(CASE WHEN {label} = 1 THEN {clipped} ELSE 1 - {clipped} END)"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"({numerator}) / nullif({denominator}, 0)"


def latest_predictions(log_table: str) -> str:
    return f"(SELECT * FROM {log_table} QUALIFY row_number() OVER (PARTITION BY {RUN}, id ORDER BY scored_at DESC) = 1)"


def auc(
    source: str, group_by: str, label: str = "y_true", score: str = "y_proba"
) -> str:
    """Build a subquery for ``auc`` per group from the Mann-Whitney U statistic. Input rows must be valid."""
    u_statistic = f"sum(rank * {label}) - sum({label}) * (sum({label}) + 1) / 2"
    return f"""(
        SELECT {group_by}, {safe_divide(u_statistic, f"sum({label}) * sum(1 - {label})")} AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY {score})
                        + (count(*) OVER (PARTITION BY {group_by}, {score}) - 1) / 2 AS rank FROM {source})
        GROUP BY ALL)"""


def linear_scores(source: str, model_filter: str) -> str:
    """Build a subquery with fold ``scores`` and their mean ``target`` per row and matching linear model version."""
    terms = f"list_transform(m.names, lambda name, i: m.weights[i] * {feature_value('name')})"
    margin = (
        f"list_reduce(list_prepend(m.bias, {terms}), lambda total, term: total + term)"
    )
    return f"""(
        SELECT *, list_reduce(scores, lambda total, score: total + score) / 5 AS target
        FROM (SELECT r.*, {RUN}, list_transform(models, lambda m: {sigmoid(margin)}) AS scores
              FROM {source} r, (
                  SELECT {RUN}, list({{names: feature_names, weights: weights, bias: bias}} ORDER BY fold) AS models
                  FROM {LATEST_SAVES}
                  WHERE fold BETWEEN 0 AND 4 AND list_has_all({FEATURE_LIST}, feature_names) AND {model_filter}
                  GROUP BY ALL HAVING count(*) = 5)))"""


def ensemble_scores(source: str, model_name: str, version: str = "v1") -> str:
    return linear_scores(
        source, f"model_name = '{model_name}' AND model_version = '{version}'"
    )


def stratified_folds(source: str, target: str) -> str:
    """Build a subquery with ``id`` and a stratified ``kfold`` for each row with a non-null target.

    Fold numbers are allocated round-robin, then sorted within each class and assigned to its rows in id order.
    """
    return f"""(
        WITH ranked AS (
            SELECT id, min(id) OVER (PARTITION BY {target}) AS class,
                   row_number() OVER (PARTITION BY {target} ORDER BY id) AS place
            FROM {source} WHERE {target} IS NOT NULL),
        dealt AS (SELECT class, ((row_number() OVER (ORDER BY class, id) - 1) % 5)::INT AS kfold FROM ranked)
        SELECT id, kfold FROM ranked
        JOIN (SELECT *, row_number() OVER (PARTITION BY class ORDER BY kfold) AS place FROM dealt)
        USING (class, place))"""


def naive_bayes_statistics(
    source: str, features: Sequence[str] = WORKOUT_FEATURES, kept: str = "true"
) -> str:
    """Build a subquery for naive Bayes class statistics per ``model``, ``label`` and ``feature_name``.

    ``source`` must have ``model`` and ``label`` columns. ``kept`` is a predicate on the unpivoted feature rows.
    """
    return f"""(
        WITH cells AS (
            SELECT model, label, feature_name, {feature_value("feature_name", features)} AS x
            FROM {source}, (SELECT unnest({list(features)}) AS feature_name) WHERE {kept}),
        overall AS (
            SELECT model, max(n) AS n, max(spread) AS spread
            FROM (SELECT model, feature_name, count(*) AS n, var_pop(x) AS spread FROM cells GROUP BY ALL)
            GROUP BY ALL)
        SELECT model, label, feature_name, count(*) AS n_rows, count(*) / max(n) AS class_share,
               avg(x) AS mean_value, var_pop(x) + 1e-9 * max(spread) AS variance_value
        FROM cells JOIN overall USING (model) GROUP BY model, label, feature_name)"""


# Aggregate expression; each group must be one input row joined to one model's class statistics.
NAIVE_BAYES_SCORE = sigmoid(
    f"""2 * avg((2 * label - 1) * ln(class_share)) - sum((2 * label - 1)
        * (ln(variance_value) + ({feature_value("feature_name")} - mean_value) ** 2 / variance_value)) / 2"""
)
STRAIN_ROWS = f"(SELECT * FROM lab_workouts WHERE kfold BETWEEN 0 AND 4 AND strained IN (0, 1) AND {complete()})"

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
INTEGER = "[+-]?[0-9]+"
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
UPLOAD_FIELDS = f"""(
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN list_transform(
        regexp_extract_all(line_text || ',', '{_FIELD},', 1),
        lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) END AS fields
    FROM upload_lines)"""


def _typed_uploads() -> str:
    cast_exprs = {
        "id": f"CASE WHEN regexp_full_match(t_id, '{INTEGER}') THEN try_cast(t_id AS BIGINT) END",
        **{
            name: f"""CASE WHEN regexp_full_match(t_{name}, '{DECIMAL}') AND isfinite(try_cast(t_{name} AS DOUBLE))
                      THEN try_cast(t_{name} AS DOUBLE) END"""
            for name in WORKOUT_FEATURES
        },
        "outdoor": "CASE WHEN lower(t_outdoor) IN ('true', '1', 'false', '0') THEN t_outdoor::BOOLEAN END",
    }
    raw_columns = ", ".join(
        f"trim(d.fields[list_position(h.fields, '{name}')], ' ') AS t_{name}"
        for name in cast_exprs
    )
    has_valid_header = " AND ".join(
        f"len(list_filter(h.fields, lambda f: f = '{name}')) = 1"
        for name in [*cast_exprs, "Sex"]
    )
    has_invalid_value = " OR ".join(
        f"t_{name} != '' AND {expr} IS NULL" for name, expr in cast_exprs.items()
    )
    typed_columns = ", ".join(
        f"CASE WHEN status = 'ok' THEN {expr} END AS {name}"
        for name, expr in cast_exprs.items()
    )
    return f"""(
        SELECT file_id, line_no, status, CASE WHEN status = 'ok' THEN nullif(t_sex, '') END AS sex, {typed_columns}
        FROM (SELECT *, CASE WHEN header_ok IS NOT true THEN 'bad_header' WHEN shape_ok IS NOT true THEN 'malformed'
                             WHEN {has_invalid_value} THEN 'bad_value' ELSE 'ok' END AS status
              FROM (SELECT d.file_id, d.line_no, {has_valid_header} AS header_ok, len(d.fields) = len(h.fields) AS shape_ok,
                           d.fields[list_position(h.fields, 'Sex')] AS t_sex, {raw_columns}
                    FROM {UPLOAD_FIELDS} d LEFT JOIN {UPLOAD_FIELDS} h ON h.file_id = d.file_id AND h.line_no = 1
                    WHERE d.line_no != 1)))"""


TYPED_UPLOADS = _typed_uploads()
