"""Gold: a star schema of two dimensions and two fact tables. Nothing is deduplicated, so repeats multiply."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.feeds import COMPANIES, JOB_POSTINGS, Feed
from hirelake.functions.readings import parse_id, whole_number
from hirelake.operators.joins import balanced_left_join
from hirelake.operators.sizing import stored_if_large
from hirelake.operators.weights import count_copies, weighted_left_join

# The published names of the company size codes 0 to 7, and of any other or missing code.
SIZE_LABELS = (
    "Très petite (< 10)",
    "Petite (10-50)",
    "Petite-Moyenne (50-200)",
    "Moyenne (200-500)",
    "Grande (500-1000)",
    "Très grande (1000-5000)",
    "Énorme (5000-10000)",
    "Géant (> 10000)",
)
UNKNOWN_SIZE_LABEL = "Non renseigné"

_LABEL_BY_CODE = "map({})".format(
    ", ".join(f"{code}, '{label}'" for code, label in enumerate(SIZE_LABELS))
)

_POSITION_COLUMNS = (
    "formatted_work_type",
    "formatted_experience_level",
    "location",
    "remote_allowed",
)
_SALARY_COLUMNS = ("min_salary", "med_salary", "max_salary")
_ENGAGEMENT_COLUMNS = ("applies", "views", "original_listed_time", "sponsored")
_POSTING_COLUMNS = (
    "job_id",
    "company_name",
    "job_title",
    *_POSITION_COLUMNS,
    *_SALARY_COLUMNS,
    "pay_period",
    *_ENGAGEMENT_COLUMNS,
)

# What the posting facts take from a company, and what the industry facts take from a posting.
EMPLOYER_COLUMNS = ("company_id", "company_size_label", "country", "city")
INDUSTRY_FACT_INPUT_COLUMNS = ("job_title", *_SALARY_COLUMNS, "company_size_label")

LeftJoin = Callable[[DataFrame, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class Dimension:
    """A projection of one silver table. Its columns are SQL, so that it can also be stored as a view."""

    source: Feed
    columns: tuple[str, ...]

    def of(self, silver: DataFrame) -> DataFrame:
        return silver.selectExpr(*self.columns)


DIM_COMPANIES = Dimension(
    COMPANIES,
    (
        "company_id",
        "coalesce(company_name, 'Unknown') AS company_name",
        "description",
        f"coalesce(try_element_at({_LABEL_BY_CODE}, company_size), '{UNKNOWN_SIZE_LABEL}') AS company_size_label",
        "country",
        "city",
        "url",
    ),
)

DIM_JOBS = Dimension(
    JOB_POSTINGS,
    (
        "job_id",
        "coalesce(title, 'Unknown') AS job_title",
        *_POSITION_COLUMNS,
        "work_type",
        "coalesce(pay_period, 'Not specified') AS pay_period",
        "currency",
        *_SALARY_COLUMNS,
    ),
)

DIMENSIONS = {"dim_companies": DIM_COMPANIES, "dim_jobs": DIM_JOBS}
# Each fact table, with a column that is null exactly in the rows that found no partner.
FACTS = {"fact_job_postings": "company_id", "fact_job_industries": "job_title"}
OBJECTS = (*DIMENSIONS, *FACTS)


def build_posting_facts(
    postings: DataFrame, dim_companies: DataFrame, join: LeftJoin = balanced_left_join
) -> DataFrame:
    """Every silver posting with its company's id, size class and place.

    Despite its name, ``company_name`` usually holds the company's id, spelled like ``7342.0``. A posting whose
    company is unknown keeps a null size label, unlike one whose company states no size.
    """
    employers = dim_companies.selectExpr("company_id AS company_key", *EMPLOYER_COLUMNS)
    return join(
        _prepare_postings_for_join(postings, _POSTING_COLUMNS), employers, "company_key"
    ).drop("company_key")


def build_industry_facts(
    links: DataFrame, fact_job_postings: DataFrame, join: LeftJoin = balanced_left_join
) -> DataFrame:
    """Every link from a job to an industry, with the title, salaries and size class of the job's postings."""
    return join(
        links,
        fact_job_postings.select(
            parse_id("job_id").alias("job_id"), *INDUSTRY_FACT_INPUT_COLUMNS
        ),
        "job_id",
    )


def select_posting_inputs(postings: DataFrame) -> DataFrame:
    """Just the columns of silver postings that :func:`posting_facts` needs."""
    return _prepare_postings_for_join(postings, _POSTING_COLUMNS)


def build_industry_fact_inputs(
    postings: DataFrame, dim_companies: DataFrame
) -> DataFrame:
    """The columns of :func:`posting_facts` that :func:`industry_facts` needs, from postings that are costly to find."""
    postings = _prepare_postings_for_join(
        postings,
        [
            "job_id",
            *(name for name in INDUSTRY_FACT_INPUT_COLUMNS if name in _POSTING_COLUMNS),
        ],
    )
    employers = dim_companies.selectExpr(
        "company_id AS company_key", "company_size_label"
    )
    return balanced_left_join(
        stored_if_large(postings), employers, "company_key"
    ).select("job_id", *INDUSTRY_FACT_INPUT_COLUMNS)


def build_weighted_posting_facts(
    postings: DataFrame, dim_companies: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Some columns of :func:`posting_facts` as weighted rows."""
    from_employer = [name for name in columns if name in EMPLOYER_COLUMNS]
    from_posting = [name for name in columns if name not in EMPLOYER_COLUMNS]
    postings = _prepare_postings_for_join(postings, from_posting)
    employers = count_copies(
        dim_companies, F.col("company_id").alias("company_key"), *from_employer
    )
    if set(from_posting) <= set(_POSITION_COLUMNS):
        # With so few different values, counting the postings first leaves little to join.
        return weighted_left_join(
            count_copies(postings, *postings.columns), employers, "company_key"
        )
    # Once stored, the companies have a known size. If it allows a broadcast, the postings are not shuffled.
    return weighted_left_join(postings, stored_if_large(employers), "company_key")


def build_weighted_industry_facts(
    links: DataFrame,
    postings: DataFrame,
    dim_companies: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Some columns of :func:`industry_facts` as weighted rows."""
    linked = [name for name in columns if name in INDUSTRY_FACT_INPUT_COLUMNS]
    if "company_size_label" not in linked:
        # Then only the repeated companies make a difference, and they are usually few.
        dim_companies = count_copies(dim_companies, "company_id").filter("copies > 1")
    facts = build_weighted_posting_facts(postings, dim_companies, ["job_id", *linked])
    partners = facts.select(parse_id("job_id").alias("job_id"), *linked, "copies")
    return weighted_left_join(count_copies(links, *links.columns), partners, "job_id")


def _prepare_postings_for_join(
    postings: DataFrame, columns: Sequence[str]
) -> DataFrame:
    key = (
        F.col("company_key")
        if "company_key" in postings.columns
        else whole_number("company_name")
    )
    return postings.withColumnRenamed("title", "job_title").select(
        *columns, key.alias("company_key")
    )
