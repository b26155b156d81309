import pytest

from tessera.plans import salaries as S
from tests.helpers import assert_same_rows, data_dir, duckdb_rows

CASES = [
    (S.salary_remote_manager_countries, S.SALARY_REMOTE_MANAGER_COUNTRIES_SQL),
    (S.salary_large_company_countries, S.SALARY_LARGE_COMPANY_COUNTRIES_SQL),
    (S.salary_remote_share, S.SALARY_REMOTE_SHARE_SQL),
    (S.salary_above_title_average, S.SALARY_ABOVE_TITLE_AVERAGE_SQL),
    (S.salary_best_country_per_title, S.SALARY_BEST_COUNTRY_PER_TITLE_SQL),
    (S.salary_average_rank, S.SALARY_AVERAGE_RANK_SQL),
    (S.salary_sustained_growth, S.SALARY_SUSTAINED_GROWTH_SQL),
    (S.salary_remote_share_change, S.SALARY_REMOTE_SHARE_CHANGE_SQL),
    (S.salary_yearly_change, S.SALARY_YEARLY_CHANGE_SQL),
    (S.salary_scoped_view, S.SALARY_SCOPED_VIEW_SQL),
    (S.salary_title_advice, S.SALARY_TITLE_ADVICE_SQL),
    (S.salary_title_year_pivot, S.SALARY_TITLE_YEAR_PIVOT_SQL),
    (S.salary_year_impute, S.SALARY_YEAR_IMPUTE_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duckdb_rows(sql, d))


def test_scoped_view_is_registered(spark):
    S.salary_scoped_view(spark, data_dir("odd"), level="SE")
    levels = {r[0] for r in spark.sql("SELECT DISTINCT experience_level FROM salaries_se").collect()}
    assert levels <= {"SE"}
