"""Group free-text job titles into occupations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import entities
from hirelake.functions.titles import seniority, extract_title_phrases
from hirelake.lake import open_lake
from hirelake.operators.components import connected_components
from hirelake.operators.joins import join_groups
from hirelake.operators.ranking import most_frequent
from hirelake.operators.weights import weighted_count_if, count_copies
from hirelake.sources.scratch import materialize

# Minimum frequency ratio of a canonical phrase to its misspelling.
_DOMINANCE_RATIO = 2
# Expected fraction of a misspelled phrase's skill tags drawn from the overall distribution rather than its occupation.
_TAG_NOISE_RATE = 0.3
# Reject a match if its skills favour the overall distribution over the candidate occupation by more than these log odds.
_DECISIVE_LOG_ODDS = 5


def title_occupation_groups(spark: SparkSession, source: str) -> DataFrame:
    """Assign every job title to an occupation, so rankings are not split by spelling, seniority, location or shift.

    Each title is split into phrases. A rare phrase is merged into a more frequent one if they differ by a typo,
    unless their jobs require different skills. A title's occupation is the phrase that most often appears as a
    standalone title, falling back to the first phrase that is not a known location.

    Return one row per exact title, with its seniority and its occupation's name, size and most frequent skill.
    """
    lake = open_lake(spark, source)
    postings = materialize(
        count_copies(
            entities.postings(lake),
            "job_key",
            F.col("title").alias("job_title"),
            "location",
        )
    )
    titles = materialize(
        count_copies(postings, "job_title").withColumn(
            "phrases", extract_title_phrases("job_title")
        )
    )
    tags = (
        postings.select("job_key", "job_title")
        .distinct()
        .join(entities.job_skills(lake), "job_key")
    )
    tags = materialize(count_copies(tags, "job_title", "skill_abr"))
    title_phrases = titles.select("*", F.posexplode("phrases").alias("order", "phrase"))

    phrase_tags = materialize(
        count_copies(
            join_groups(tags, title_phrases.drop("copies"), ["job_title"]),
            "phrase",
            "skill_abr",
        )
    )
    components = connected_components(
        _find_misspelling_edges(count_copies(title_phrases, "phrase"), phrase_tags)
    )
    title_phrases = join_groups(
        title_phrases,
        components.withColumnRenamed("node", "phrase"),
        ["phrase"],
        "left",
    )
    title_phrases = title_phrases.withColumn(
        "component", F.coalesce("component", "phrase")
    )
    assignments = materialize(
        _extract_occupation_phrases(
            title_phrases, postings.select("location").distinct()
        )
    )

    occupations = (
        assignments.groupBy("component", "phrase")
        .agg(F.sum("postings").alias("postings"), F.count("*").alias("titles"))
        .groupBy("component")
        .agg(
            F.nullif(most_frequent("phrase", "postings"), F.lit("")).alias(
                "occupation"
            ),
            F.sum("postings").alias("occupation_postings"),
            F.sum("titles").alias("occupation_titles"),
        )
    )
    top_skills = (
        count_copies(
            join_groups(tags, assignments, ["job_title"]), "component", "skill_abr"
        )
        .groupBy("component")
        .agg(most_frequent("skill_abr", "copies").alias("leading_skill"))
    )
    return join_groups(
        assignments, occupations.join(top_skills, "component", "left"), ["component"]
    ).select(
        "job_title",
        "occupation",
        seniority("job_title").alias("seniority"),
        "postings",
        "occupation_postings",
        "occupation_titles",
        "leading_skill",
    )


def _extract_occupation_phrases(
    title_phrases: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return each title's ``postings`` count and the ``phrase`` and ``component`` that identify its occupation."""
    standalone = title_phrases.groupBy("component").agg(
        weighted_count_if(F.size("phrases") == 1).alias("alone")
    )
    places = locations.select(
        F.explode(extract_title_phrases("location")).alias("phrase"),
        F.lit(True).alias("is_place"),
    )
    candidates = join_groups(
        join_groups(title_phrases, standalone, ["component"]),
        places.distinct(),
        ["phrase"],
        "left",
    )
    best = F.min(
        F.struct(
            -F.col("alone"), F.isnotnull("is_place"), "order", "phrase", "component"
        )
    ).alias("best")
    assignments = candidates.groupBy(
        "job_title", F.col("copies").alias("postings")
    ).agg(best)
    return assignments.select("job_title", "postings", "best.phrase", "best.component")


def _find_misspelling_edges(phrases: DataFrame, tags: DataFrame) -> DataFrame:
    """Return edges from each phrase ``a`` to the most frequent phrase ``b`` of which it is a plausible misspelling.

    Candidates come from a self-join on deletion hashes. Each join key has at most one phrase per letter and position.
    """
    keyed = materialize(
        phrases.withColumn("key", F.explode(_deletion_hashes(F.col("phrase"))))
    )
    rare, common = (keyed.toDF(side, f"{side}_postings", "key") for side in "ab")
    candidates = rare.join(common, "key").filter(
        F.col("b_postings") >= _DOMINANCE_RATIO * F.col("a_postings")
    )
    candidates = materialize(
        candidates.drop("key").distinct().filter(_is_plausible_typo())
    )

    base_rate = F.col("copies") / tags.select(F.sum("copies")).scalar()
    base_rates = count_copies(tags, "skill_abr").select(
        "skill_abr", base_rate.alias("market_share")
    )
    totals = count_copies(tags, "phrase").toDF("b", "b_tags")
    pair_skills = join_groups(
        candidates.join(tags.toDF("a", "skill_abr", "a_skill_tags"), "a"), totals, ["b"]
    )
    pair_skills = join_groups(
        pair_skills,
        tags.toDF("b", "skill_abr", "b_skill_tags"),
        ["b", "skill_abr"],
        "left",
    )
    lift = (
        F.coalesce("b_skill_tags", F.lit(0)) / F.col("b_tags") / F.col("market_share")
    )
    log_odds = F.sum(
        F.col("a_skill_tags") * F.log(_TAG_NOISE_RATE + (1 - _TAG_NOISE_RATE) * lift)
    ).alias("log_odds")
    pair_scores = (
        join_groups(pair_skills, base_rates, ["skill_abr"])
        .groupBy("a", "b")
        .agg(log_odds)
    )

    matches = candidates.join(
        pair_scores.filter(F.col("log_odds") < -_DECISIVE_LOG_ODDS), ["a", "b"], "anti"
    )
    return matches.groupBy("a").agg(most_frequent("b", "b_postings").alias("b"))


def _is_plausible_typo() -> Column:
    """Check whether phrase ``a`` is a plausible typo of phrase ``b``.

    Transposed or repeated letters always qualify, but other edits may produce a valid word (baker, banker). That is
    more likely for short phrases, so they must be relatively rarer to count as typos.
    """
    a_letters, b_letters = (F.sort_array(F.split(side, "")) for side in "ab")
    a_collapsed, b_collapsed = (
        F.regexp_replace(side, r"(.)\1+", "$1") for side in "ab"
    )
    min_ratio = _DOMINANCE_RATIO * (
        1 + F.pow(3, 7 - F.least(F.length("a"), F.length("b")))
    )
    is_rare_enough = F.col("b_postings") >= min_ratio * F.col("a_postings")
    return (
        (a_letters == b_letters)
        | (a_collapsed == b_collapsed)
        | (is_rare_enough & (F.levenshtein("a", "b", 1) == 1))
    )


def _deletion_hashes(phrase: Column) -> Column:
    """Hash a phrase and each of its single-character deletions. Phrases one edit apart share a hash."""
    positions = F.sequence(F.lit(1), F.length(phrase) + 1)
    return F.array_distinct(
        F.transform(
            positions, lambda pos: F.xxhash64(F.overlay(phrase, F.lit(""), pos, 1))
        )
    )
