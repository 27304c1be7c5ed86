"""Tests for the salary survey and health survey jobs."""

from math import nan

from statloom.jobs import health, salaries


def test_salary_survey_summaries(folder):
    folder.table(
        "salaries",
        "company title total_comp gender height zodiac",
        ("TAL-MIRUQ", "Data Scientist", "10", "Female", "60", 10),
        ("tal-miruq", "data scientist", "4e1", "male", "172cm", 9),
        (" vorqel", "Data Scientist", "11", None, "70", None),
        ("vorqel", None, "NA", "Male", None, None),
    )
    expected_stats = (2, 25, 21.2132, 17.5, 25, 32.5, 10, 40, 0, 1)
    assert folder.run(salaries.salary_by_company_title) == [
        ("Tal-Miruq", "Data Scientist", *expected_stats)
    ]
    assert folder.run(
        salaries.salary_title_company_table, "title tal_miruq vorqel"
    ) == [("Data Scientist", 25, None)]
    bins = folder.run(
        salaries.salary_histograms,
        "bin low_edge n",
        "variable = 'total_comp' AND n > 0",
    )
    assert bins == [(1, 10, 1), (2, 11, 1), (30, 39, 1)]
    assert folder.run(salaries.survey_group_comparison) == [
        ("data_science", 2, None, None, 1, 0, 65, 7.0711, 0),
        ("other", 1, None, None, 0, 0, None, None, 1),
    ]
    top_answers = folder.run(
        salaries.survey_most_common_answers, where="question IN ('race', 'zodiac')"
    )
    assert top_answers == [("race", None, 0, 4, 1), ("zodiac", "9", 1, 2, 3)]


def test_equal_salaries_fall_in_same_bin(folder):
    flag_columns = "deg_masters deg_bachelors deg_doctorate deg_highschool deg_somecollege race_asian race_white race_multi"
    constants = dict.fromkeys(
        f"{flag_columns} race_black race_hispanic time_with_company age zodiac sat gpa".split(),
        1,
    )
    responses = [("5", "Female"), ("5", "Male"), ("17", "Female"), ("99", "female")]
    folder.table(
        "salaries",
        "total_comp gender",
        *responses,
        years_experience="1",
        height="1",
        **constants,
    )
    assert folder.run(salaries.salary_female_share_by_pay) == [
        (1, 5, 5, 2, 5, 0.5),
        (24, 16, 17, 1, 17, 1),
    ]


def test_risk_model_with_tied_scores_at_threshold(folder):
    zero_features = dict.fromkeys(
        ["high_bp", "high_chol", "general_health", "age_bracket", "heavy_drinker"], 0
    )
    respondents = [
        (1, 1, 115.0),
        (2, 0, 115.0),
        (3, 0, 99.0),
        (4, 1, nan),
        (5, None, 131.0),
    ]
    folder.table(
        "health_survey", "respondent_id diabetes bmi", *respondents, **zero_features
    )
    expected_scores = [
        (1, 0, 0.5, 1),
        (2, 0, 0.5, 1),
        (3, -1, 0.2689, 0),
        (4, None, None, None),
        (5, 1, 0.7311, 1),
    ]
    assert folder.run(health.risk_model_scores) == expected_scores
    assert folder.run(health.risk_model_confusion) == [
        (0, 0, 1),
        (0, 1, 1),
        (1, 0, 0),
        (1, 1, 1),
    ]
    assert folder.run(health.risk_model_curves) == [
        (1, 0.5, 1, 1, 1, 0.5, 0.5, True),
        (2, 0.2689, 1, 2, 1, 1, 0.3333, True),
    ]
    assert folder.run(health.risk_model_report, "label precision recall auc") == [
        ("0", 1, 0.5, 0.75),
        ("1", 0.5, 1, 0.75),
        ("macro", 0.75, 0.75, 0.75),
        ("weighted", 0.8333, 0.6667, 0.75),
    ]
