"""Definitions of the job board's eight source feeds."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A source feed, delivered either as CSV with the given column order or as one JSON array per file."""

    name: str
    csv_columns: tuple[str, ...] = ()

    @property
    def is_json(self) -> bool:
        return not self.csv_columns

    @property
    def file_name(self) -> str:
        return f"{self.name}.json" if self.is_json else f"{self.name}.csv"

    @property
    def columns(self) -> tuple[str, ...]:
        return self.csv_columns or ("data",)

    @property
    def text_schema(self) -> str:
        """The export schema, in which JSON elements are stored as strings."""
        return ", ".join(f"{column} STRING" for column in self.columns)

    @property
    def bronze_columns(self) -> tuple[str, ...]:
        """The bronze columns. ``spelled`` is null except in the rare case that ``data`` reformats a JSON number."""
        return self.csv_columns or ("data", "spelled")

    @property
    def bronze_schema(self) -> str:
        return "data VARIANT, spelled VARIANT" if self.is_json else self.text_schema


# Columns of a raw posting record, in file order.
_POSTING_COLUMNS = """
    job_id company_name title description max_salary med_salary min_salary pay_period formatted_work_type
    location applies original_listed_time remote_allowed views job_posting_url application_url
    application_type expiry closed_time formatted_experience_level skills_desc listed_time posting_domain
    sponsored work_type currency compensation_type
"""

JOB_POSTINGS = Feed("job_postings", tuple(_POSTING_COLUMNS.split()))
BENEFITS = Feed("benefits", ("job_id", "inferred", "type"))
EMPLOYEE_COUNTS = Feed(
    "employee_counts",
    ("company_id", "employee_count", "follower_count", "time_recorded"),
)
JOB_SKILLS = Feed("job_skills", ("job_id", "skill_abr"))
COMPANIES = Feed("companies")
COMPANY_INDUSTRIES = Feed("company_industries")
COMPANY_SPECIALITIES = Feed("company_specialities")
JOB_INDUSTRIES = Feed("job_industries")

FEEDS = (
    JOB_POSTINGS,
    BENEFITS,
    EMPLOYEE_COUNTS,
    JOB_SKILLS,
    COMPANIES,
    COMPANY_INDUSTRIES,
    COMPANY_SPECIALITIES,
    JOB_INDUSTRIES,
)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
