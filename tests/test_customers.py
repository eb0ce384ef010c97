"""Tests for customer history and the models fitted to it, with hand-computed expected results."""

from loadcast.customers.book import book_movement, cohort_retention
from loadcast.customers.timelines import product_transitions
from loadcast.ingest.history import enrollment_versions
from loadcast.models.account_mix import project_account_mix
from loadcast.models.churn import fit_retention_rates, fit_variable_curve
from tests.books import GREEN, contract, enrollment
from tests.comparison import all_values, values


def test_new_version_starts_when_tracked_values_change_or_revert(spark, books):
    offers = [(1, None), (2, ""), (3, "A"), (3, "B"), (4, None)]
    feed = [
        enrollment(1, offer=offer, date_provisioned=f"2016-01-0{day}")
        for day, offer in offers
    ]
    versions_df = enrollment_versions(
        spark,
        books(
            enrollments=[*feed, enrollment(1, date_provisioned=None), enrollment(None)]
        ),
    )
    assert values(versions_df, "version_no", "offer", "valid_from", "valid_to") == [
        (1, "", "2016-01-01", "2016-01-03"),
        (2, "B", "2016-01-03", "2016-01-04"),
        (3, "", "2016-01-04", None),
    ]


def test_book_movement_rolls_forward_and_counts_drop_on_end_date_as_expiry(
    spark, books
):
    contracts = [
        contract(1, startdate="2010-01-01", dropdate="2016-06-01"),
        contract(2, enddate="2016-05-31", dropdate="2016-05-31"),
        contract(3),
        contract(4, dropdate=None),
        contract(5, dropdate="2016-05-16"),
    ]
    months = all_values(book_movement(spark, books(contracts=contracts)).drop("ldc"))
    assert (len(months), months[0]) == (48, (2012, 7, 1, 0, 0, 0, 1, 0))
    assert months[-2:] == [(2016, 5, 1, 2, 0, 1, 2, 0), (2016, 6, 2, 0, 1, 0, 1, 0.5)]


def test_cohort_retention_ends_at_last_full_month(spark, books):
    drop_dates = ["2016-03-31 23:59:59", "2016-04-01", "2016-05-31", "2016-06-01", None]
    march_cohort = [
        contract(i, startdate="2016-03-10", dropdate=drop)
        for i, drop in enumerate(drop_dates)
    ]
    folder = books(
        contracts=[
            *march_cohort,
            contract(8, term=None, dropdate="2016-05-20"),
            contract(9, startdate="2016-06-01"),
        ]
    )
    assert all_values(cohort_retention(spark, folder)) == [
        (201603, 12, 0, 4, 3, 0.75),
        (201603, 12, 1, 4, 2, 0.5),
        (201603, 12, 2, 4, 1, 0.25),
        (201605, None, 0, 1, 0, 0),
    ]


def test_contracts_with_same_start_date_are_ordered_by_id(spark, books):
    same_account = [
        contract(2, account="A", campaign_id=GREEN),
        contract(1, account="A"),
        contract(3, account="A", campaign_id=-1, auto_renew=1),
    ]
    folder = books(
        contracts=[
            *same_account,
            contract(4),
            contract(5, account=None),
            contract(6, startdate=None),
        ]
    )
    assert all_values(product_transitions(spark, folder)) == [
        ("brown_term", "green_term", 1, 1, 0.5),
        ("brown_term", "none", 1, 1, 0.5),
        ("green_term", "unknown_renewal", 1, 1, 1),
        ("unknown_renewal", "none", 1, 1, 1),
    ]


def test_account_mix_projection_uses_past_year_transition_rates(spark, books):
    # One of the four observed transitions from "term" ends the term; two of the 32 from "none" start one.
    term_contracts = [
        contract(1, startdate="2016-03-01"),
        contract(2, startdate="2016-05-01", enddate="2016-06-01"),
    ]
    folder = books(
        contracts=[
            *term_contracts,
            contract(3, dropdate=None),
            contract(4, account=None),
        ]
    )
    projected = values(
        project_account_mix(spark, folder),
        "months_ahead",
        "status",
        "expected_accounts",
    )
    assert len(projected) == 75
    assert [row[1:] for row in projected[:6]] == [
        ("none", 2),
        ("renewal", 0),
        ("term", 1),
        ("none", 2.125),
        ("renewal", 0),
        ("term", 0.875),
    ]


def test_only_drops_up_to_run_time_reduce_retention(spark, books):
    drop_dates = [
        "2016-06-27 18:30:00",
        "2016-06-27 18:30:01",
        "2016-04-27 23:00",
        None,
    ]
    contracts = [
        contract(i, startdate="2016-04-27", dropdate=drop)
        for i, drop in enumerate(drop_dates)
    ]
    folder = books(
        contracts=[
            *contracts,
            contract(8, term=None),
            contract(9, term=6, startdate="2016-04-27"),
        ]
    )
    assert all_values(fit_retention_rates(spark, folder)) == [
        ("S1", 6, 1, 0, 2, 1),
        ("S1", 12, 2, 1, 4, 0.778801),
    ]


def test_renewal_is_observed_at_each_month_start_it_spans(spark, books):
    spans = [
        ("2015-10-01", "2016-01-01"),
        ("2015-11-01 00:00:01", "2099-12-31"),
        ("2015-01-01", None),
    ]
    renewals = [
        contract(n, auto_renew=1, startdate=start, dropdate=drop, enddate=None)
        for n, (start, drop) in enumerate(spans)
    ]
    curve_df = fit_variable_curve(
        spark,
        books(
            contracts=renewals,
            variable_curve=[{"state": "S1", "period": 0, "scale": 0.9}],
        ),
    )
    assert values(
        curve_df, "period", "n_observed", "fitted_scale", "current_scale"
    ) == [
        (0, 2, 1, 0.9),
        (1, 2, 1, None),
        (2, 2, 0.5, None),
        *((period, 2, 0, None) for period in range(3, 7)),
    ]
