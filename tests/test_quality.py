from tenurelens import schemas
from tenurelens.operators import quality
from tests.rows import raw_frame


def _tables(spark):
    employees = raw_frame(
        spark,
        schemas.EMPLOYEES,
        [
            {"emp_id": 1, "first_name": "A", "last_name": "B", "start_date": "01-Jan-20", "current_employee_rating": 1},
            {"emp_id": 1, "first_name": "A", "last_name": "B", "start_date": "01-Jan-20", "current_employee_rating": 1},
            {"emp_id": 9, "first_name": "", "last_name": "B", "start_date": "01-Jan-20", "current_employee_rating": 9},
            {"emp_id": 9, "first_name": "C", "last_name": "B", "start_date": "01-Jan-20", "current_employee_rating": 9},
            {"emp_id": None, "first_name": None, "last_name": "B", "start_date": "01-Jan-20", "current_employee_rating": None},
            {"emp_id": None, "first_name": "D", "last_name": "B", "start_date": "01-Jan-20", "current_employee_rating": None},
        ],
    )
    surveys = raw_frame(spark, schemas.SURVEYS, [
        {"employee_id": 1, "survey_date": "01-01-2023", "engagement_score": 3, "satisfaction_score": 3, "work_life_balance_score": 3},
        {"employee_id": 77, "survey_date": "01-01-2023", "engagement_score": 3, "satisfaction_score": 3, "work_life_balance_score": 3},
        {"employee_id": 77, "survey_date": "01-01-2023", "engagement_score": 3, "satisfaction_score": 3, "work_life_balance_score": 3},
    ])
    training = raw_frame(spark, schemas.TRAINING, [
        {"employee_id": 1, "training_date": "01-Jan-23", "training_program_name": "X", "training_type": "internal",
         "training_outcome": "Passed ", "training_duration_days": 1, "training_cost": "1.00"},
    ])
    applicants = raw_frame(spark, schemas.APPLICANTS, [
        {"applicant_id": 5, "application_date": "01-Jan-23", "first_name": "A", "last_name": "B", "education_level": "PhD",
         "years_of_experience": 1, "desired_salary": "1.00", "status": "Accepted", "gender": "Male"},
    ])
    return {schemas.EMPLOYEES: employees, schemas.SURVEYS: surveys, schemas.TRAINING: training, schemas.APPLICANTS: applicants}


def test_planted_faults_are_found(spark):
    tables = _tables(spark)
    not_null = [tuple(r) for r in quality.check_not_null(tables).collect()]
    assert sorted(r for r in not_null if r[1] == "emp_id") == [(schemas.EMPLOYEES, "emp_id", None)] * 2
    assert (schemas.EMPLOYEES, "first_name", None) in not_null
    assert all(r[1] != "first_name" or r[2] is None for r in not_null)  # empty text is not NULL
    unique = sorted(tuple(r) for r in quality.check_unique_keys(tables).collect())
    assert unique == [(schemas.EMPLOYEES, 1, 2), (schemas.EMPLOYEES, 9, 2)]
    accepted = sorted(tuple(r) for r in quality.check_accepted_values(tables).collect())
    assert accepted == [
        (schemas.EMPLOYEES, "current_employee_rating", "9", 2),
        (schemas.APPLICANTS, "status", "Accepted", 1),
        (schemas.TRAINING, "training_outcome", "Passed ", 1),
        (schemas.TRAINING, "training_type", "internal", 1),
    ]
    orphans = [tuple(r) for r in quality.check_orphan_employee_ids(tables).collect()]
    assert orphans == [(schemas.SURVEYS, 77, 2)]


def test_report_lists_every_rule(spark):
    report = {(r["table_name"], r["column_name"], r["check_name"]): r for r in quality.data_quality_report(spark, _tables(spark)).collect()}
    assert len(report) == 34
    assert report[(schemas.EMPLOYEES, "emp_id", "not_null")]["failures"] == 2
    assert report[(schemas.EMPLOYEES, "emp_id", "unique")]["failures"] == 2
    assert report[(schemas.EMPLOYEES, "current_employee_rating", "accepted_values")]["failures"] == 1
    assert report[(schemas.SURVEYS, "engagement_score", "accepted_values")]["passed"]
    assert not report[(schemas.APPLICANTS, "status", "accepted_values")]["passed"]
    kinds = {}
    for table, column, check in report:
        kinds[check] = kinds.get(check, 0) + 1
    assert kinds == {"not_null": 24, "unique": 2, "accepted_values": 8}
