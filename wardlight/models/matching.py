"""Find probable duplicate patient records that the registry has not linked.

Records are blocked on *match keys*: field combinations that each tolerate a particular kind of
discrepancy. All records that share a key form one candidate group, which is scored as a whole. No records
are dropped and no pairs are enumerated, however common a birth date or postal code is. Keys are ordered
from strict to loose, so records that agree more closely than the rest of a group also form a smaller one.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    lower,
    md5,
    regexp_replace,
    regexp_substr,
    row_number,
    substring_index,
    trim,
    when,
    xxhash64,
    year,
)

from wardlight.models.features import as_features
from wardlight.models.training import learner, logistic_regression, predict
from wardlight.operators.population.identity import resolve_master_ids
from wardlight.scaling.concurrency import run_concurrently
from wardlight.scaling.scratch import materialize
from wardlight.scaling.skew import skew_join
from wardlight.vocabulary import STUDY_END

_DIGITS = "array_join(sort_array(split({}, '')), '')"
MATCH_KEYS = {
    "all fields": ("born", "postal", "gender", "race"),
    "birth date, postal code and gender": ("born", "postal", "gender"),
    "birth date and postal code": ("born", "postal"),
    # Tolerate a change of address.
    "birth date and postal area": ("born", "left(postal, 3)"),
    "birth date, gender and race": ("born", "gender", "race"),
    "birth date and gender": ("born", "gender"),
    "birth date and race": ("born", "race"),
    # Tolerate a birth date with a missing day, a mistyped day, month or year, or transposed digits.
    "postal code, birth year and month": ("postal", "left(born, 7)"),
    "postal code, birth year and day": ("postal", "left(born, 4)", "right(born, 2)"),
    "postal code, birth month and day": ("postal", "right(born, 5)"),
    "postal code and digits of birth date": ("postal", _DIGITS.format("born")),
    # Tolerate a missing or invalid birth date.
    "postal code, gender and race": ("postal", "gender", "race"),
}

_FIELDS = ("born", "postal", "gender", "race")
# Each group is summarized by the min, max and non-null count of each field.
_BIRTH_DATE_TYPO = (
    "min_born != max_born AND (levenshtein(min_born, max_born) = 1 OR startswith(max_born, min_born)"
    f" OR {_DIGITS.format('min_born')} = {_DIGITS.format('max_born')})"
)
FEATURES = {
    **{
        f"x_same_{name}": f"min_{name} = max_{name} AND count_{name} = group_size"
        for name in _FIELDS
    },
    **{f"x_other_{name}": f"min_{name} != max_{name}" for name in _FIELDS},
    "x_mistyped_born": _BIRTH_DATE_TYPO,
    "x_nearby_postal": "min_postal != max_postal AND left(min_postal, 3) = left(max_postal, 3)",
    "x_crowd": "ln(group_size - 1)",
}
# The two halves of a hash that identifies a group's set of records.
_HASH_COLUMNS = ("digest_a", "digest_b")

# Placeholders entered at registration when the real value is unknown.
_PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)
_PLACEHOLDERS = ("", "unknown", "00000")


def _normalize_text(text: Column) -> Column:
    normalized = lower(trim(text))
    return when(~normalized.isin(*_PLACEHOLDERS), normalized)


def _normalize_patients(patients: DataFrame) -> DataFrame:
    """Return one row per patient id, with fields normalized and placeholders replaced by null."""
    year_first = regexp_replace("birth_date", r"^(\d+)/(\d+)/(\d{4})$", "$3-$1-$2")
    birth_date = when(year_first.rlike(r"^\d{4}-\d+-\d+$"), year_first.try_cast("date"))
    is_plausible = (birth_date > _PLACEHOLDER_BIRTH_DATE) & (
        year(birth_date) <= STUDY_END.year + 1
    )
    year_month = regexp_substr("birth_date", lit(r"^\d{4}-\d\d$"))
    fields = {
        "born": coalesce(when(is_plausible, birth_date.cast("string")), year_month),
        "postal": _normalize_text(substring_index("postal_code", "-", 1)),
        "gender": _normalize_text(col("gender")),
        "race": _normalize_text(col("race")),
    }
    return (
        patients.filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(
            *[F.min(value).cast("string").alias(name) for name, value in fields.items()]
        )
    )


def _explode_match_keys(records: DataFrame) -> DataFrame:
    """Return one row per record and fully populated match key, with the key's index (`number`) and value (`key`)."""
    key_exprs = [
        f"if({' AND '.join(f'{part} IS NOT NULL' for part in parts)},"
        f" concat_ws('|', '{key_index}', {', '.join(parts)}), NULL)"
        for key_index, parts in enumerate(MATCH_KEYS.values())
    ]
    return records.selectExpr(
        "*", f"posexplode(array({', '.join(key_exprs)})) AS (number, key)"
    ).dropna(subset="key")


def _build_candidate_groups(members: DataFrame) -> DataFrame:
    """Build groups of two or more records, with the fraction of their pairs that the registry has `linked`.

    Groups with identical members are deduplicated, keeping the strictest match key.
    """
    merge_aggs = {"min": "min", "max": "max", "count": "sum"}
    person_stats = members.groupBy("key", "number", "person").agg(
        count("*").alias("n"),
        *[
            bit_xor(xxhash64("patient_id", lit(hash_column))).alias(hash_column)
            for hash_column in _HASH_COLUMNS
        ],
        *[
            expr(f"{agg}({name}) AS {agg}_{name}")
            for agg in merge_aggs
            for name in _FIELDS
        ],
    )
    groups = person_stats.groupBy("key", "number").agg(
        F.sum("n").alias("group_size"),
        expr("sum(double(n) * (n - 1)) AS linked_pairs"),
        count("*").alias("n_people"),
        *[bit_xor(hash_column).alias(hash_column) for hash_column in _HASH_COLUMNS],
        *[
            expr(f"{merge_agg}({agg}_{name}) AS {agg}_{name}")
            for agg, merge_agg in merge_aggs.items()
            for name in _FIELDS
        ],
    )
    strictest_key = F.min("number").over(Window.partitionBy(*_HASH_COLUMNS))
    deduplicated = (
        groups.filter("group_size > 1")
        .withColumn("strictest", strictest_key)
        .filter("number = strictest")
    )
    linked_fraction = "linked_pairs / group_size / (group_size - 1) AS linked"
    return as_features(
        deduplicated,
        FEATURES,
        "key",
        "number",
        "group_size",
        "n_people",
        linked_fraction,
    )


def _weighted_regression(size: int) -> LogisticRegression:
    return logistic_regression(size).setWeightCol("weight")


def duplicate_patient_matching(
    patients: DataFrame, links: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return one row per member of each candidate group that the registry has not fully linked.

    `match_probability` is the probability that two members are the same person, and `is_best` marks each
    record's most probable group. The probability comes from a logistic regression trained on the link
    rates of groups with the same agreement pattern. It is biased low because the registry misses some
    true duplicates.
    """
    normalized_patients, master_ids = run_concurrently(
        patients.sparkSession,
        lambda: materialize(_normalize_patients(patients)),
        lambda: resolve_master_ids(links),
    )
    with_master_ids = normalized_patients.join(master_ids, "patient_id", "left")
    members = _explode_match_keys(
        materialize(
            with_master_ids.withColumn("person", coalesce("master_id", "patient_id"))
        )
    )
    groups = materialize(_build_candidate_groups(members))
    # Each group yields a positive and a negative example, weighted by its fractions of linked and unlinked pairs.
    weighted_labels = "stack(2, 1, linked * group_size, 0, (1 - linked) * group_size) AS (label, weight)"
    examples = groups.selectExpr("*", weighted_labels)
    model = learner(_weighted_regression, list(FEATURES))(examples.filter("weight > 0"))

    def classify_agreement(field: str, fuzzy_label: str) -> Column:
        return (
            when(col(f"x_same_{field}") == 1, "same")
            .when(col(f"x_{fuzzy_label}_{field}") == 1, fuzzy_label)
            .when(col(f"x_other_{field}") == 1, "different")
            .otherwise("unknown")
        )

    scored = predict(model, groups.filter("n_people > 1"), default=0).select(
        "key",
        lit(list(MATCH_KEYS))[col("number")].alias("matched_on"),
        "group_size",
        classify_agreement("born", "mistyped").alias("birth_date"),
        classify_agreement("postal", "nearby").alias("postal_code"),
        col("prediction").alias("match_probability"),
        (col("prediction") >= threshold).alias("probable"),
    )
    rank = row_number().over(
        Window.partitionBy("patient_id").orderBy(desc("match_probability"), "key")
    )
    return skew_join(
        members.select("key", "patient_id", "person"), scored, ["key"], "inner"
    ).select(
        md5("key").alias("group_id"),
        "patient_id",
        col("person").alias("master_id"),
        *scored.columns[1:],
        (rank == 1).alias("is_best"),
    )
