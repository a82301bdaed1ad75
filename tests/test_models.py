"""The models: accuracy on held-out days, exact solutions, and what they must not look at."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from skyledger.plans.models import queries
from skyledger.plans.models.forecast import backtest_departures
from skyledger.plans.models.peer_groups import airport_peer_groups
from skyledger.plans.models.predictors import (
    ARRIVAL_DELAY,
    CANCELLATION,
    LATE_DEPARTURE,
)
from skyledger.plans.models.regressions import compute_adjusted_delays
from skyledger.schemas import FLIGHTS
from tests.compare import assert_rows
from tests.rows import parse_date, make_flight, make_table_df

SHARES = ["delayed_share", "cancelled_share", "long_haul_share"]
PREDICTORS = {
    predictor.name: predictor
    for predictor in (LATE_DEPARTURE, CANCELLATION, ARRIVAL_DELAY)
}


@pytest.fixture(scope="module")
def dataset(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def flights(dataset):
    """The stored flights, each with its ``age`` in days before the latest."""
    rows = pd.read_parquet(f"{dataset}/flights.parquet")
    dates = pd.to_datetime(rows.flight_date)
    return rows.assign(age=(dates.max() - dates).dt.days)


def area_under_curve(outcome: pd.Series, score: pd.Series) -> float:
    positives = outcome.sum()
    return (
        (score.rank()[outcome].sum() - positives * (positives + 1) / 2)
        / positives
        / (~outcome).sum()
    )


def root_mean_square(errors: pd.Series) -> float:
    return np.sqrt((errors**2).mean())


def test_late_departures_are_ranked_and_calibrated(spark, dataset, flights):
    scored = queries.predict_departure_delay(spark, dataset).toPandas()
    assert len(scored) == ((flights.age < 28) & ~flights.cancelled).sum()
    assert area_under_curve(scored.is_delayed, scored.probability) > 0.63
    assert abs(scored.probability.mean() - scored.is_delayed.mean()) < 0.04


def test_cancellations_are_ranked(spark, dataset, flights):
    scored = queries.predict_cancellation(spark, dataset).toPandas()
    assert len(scored) == (flights.age < 28).sum()
    assert area_under_curve(scored.cancelled, scored.probability) > 0.66


def test_arrival_delays_beat_adding_the_mean_gain(spark, dataset, flights):
    scored = queries.predict_arrival_delay(spark, dataset).toPandas()
    completed = flights[~flights.cancelled & ~flights.diverted]
    earlier = completed[completed.age >= 28]
    baseline = (
        scored.departure_delay
        + (earlier.arrival_delay - earlier.departure_delay).mean()
    )
    error = root_mean_square(scored.predicted_delay - scored.arrival_delay)
    assert len(scored) == len(completed) - len(earlier)
    assert error < 0.96 * root_mean_square(baseline - scored.arrival_delay)


@pytest.mark.parametrize("predictor", PREDICTORS.values(), ids=PREDICTORS)
def test_a_saved_model_scores_unseen_codes_without_their_outcome(
    spark, tmp_path, predictor
):
    history = [
        make_flight(
            airline=f"X{n % 3}",
            departure_delay=n % 6,
            arrival_delay=n,
            cancelled=n > 25,
        )
        for n in range(30)
    ]
    recent = [
        make_flight(flight_date="2024-03-01"),
        make_flight(
            "NEW-NEW",
            flight_date="2024-03-01",
            airline="??",
            departure_hour=None,
            distance=-1,
        ),
        make_flight(flight_date="2024-03-01", departure_delay=2**31 - 1),
    ]
    scored = predictor.backtest(
        make_table_df(spark, FLIGHTS, history + recent), str(tmp_path / "model")
    )
    known = [
        "flight_date",
        "airline",
        "origin_airport",
        "distance",
        "departure_hour",
        predictor.offset,
    ]
    unflown = make_table_df(spark, FLIGHTS, recent).select(*filter(None, known))
    rescored = predictor.score(PipelineModel.load(str(tmp_path / "model")), unflown)
    estimates = scored.select(predictor.output).collect()
    assert len(estimates) == len(recent) and np.isfinite(estimates).all()
    assert_rows(rescored.select(predictor.output), estimates)


@pytest.mark.parametrize("predictor", PREDICTORS.values(), ids=PREDICTORS)
def test_a_planted_effect_is_learned_from_the_earlier_flights_alone(
    spark, tmp_path, predictor
):
    def troubled(code: str, date: str) -> list[dict]:
        slow = make_flight(airline=code, flight_date=date, arrival_delay=60)
        return [slow, slow | {"departure_delay": 1}, slow | {"cancelled": True}]

    history = [*troubled("XB", "2024-01-15"), make_flight()] * 200
    reversed_lately = [
        *troubled("XA", "2024-03-01"),
        make_flight(airline="XB", flight_date="2024-03-01"),
    ] * 600
    scored = predictor.backtest(
        make_table_df(spark, FLIGHTS, history + reversed_lately),
        str(tmp_path / "model"),
    )
    estimates = dict(
        scored.where("departure_delay = 0")
        .select("airline", predictor.output)
        .distinct()
        .collect()
    )
    assert estimates["XB"] > estimates["XA"] + 0.2


@pytest.mark.parametrize("predictor", PREDICTORS.values(), ids=PREDICTORS)
def test_an_outcome_that_never_varied_is_predicted_again(spark, tmp_path, predictor):
    rows = [make_flight(), make_flight(flight_date="2024-02-12")]
    scored = predictor.backtest(
        make_table_df(spark, FLIGHTS, rows), str(tmp_path / "model")
    )
    assert_rows(
        scored.select("flight_date", predictor.output),
        [(parse_date("2024-02-12"), 0.0)],
    )


def test_nothing_is_scored_without_earlier_flights(spark, tmp_path):
    rows = [make_flight(), make_flight(flight_date="2024-02-11")]
    assert LATE_DEPARTURE.backtest(
        make_table_df(spark, FLIGHTS, rows), str(tmp_path / "model")
    ).isEmpty()


def test_forecast_beats_repeating_last_week(spark, dataset, flights):
    found = queries.forecast_airport_departures(spark, dataset).toPandas()
    departures = (
        flights[~flights.cancelled].groupby(["origin_airport", "age"]).size().to_dict()
    )
    latest = flights.flight_date.max()
    days = [
        (code, (latest - date).days)
        for code, date in zip(found.origin_airport, found.flight_date)
    ]
    baseline = [departures.get((code, 14 + age % 7), 0) for code, age in days]
    assert sorted(days) == sorted(
        {(code, ahead) for code, age in departures if age >= 14 for ahead in range(14)}
    )
    assert list(found.departures) == [departures.get(key, 0) for key in days]
    assert (found.forecast >= 0).all()
    assert root_mean_square(
        found.forecast - found.departures
    ) < 0.85 * root_mean_square(baseline - found.departures)


def test_forecast_repeats_a_steady_week_whatever_happens_in_the_horizon(spark):
    monday = parse_date("2024-01-01")
    dates = [monday + datetime.timedelta(days=n) for n in range(35)]
    history = [
        make_flight(flight_date=date)
        for date in dates[:21]
        for _ in range(date.isoweekday())
    ]
    horizon = [make_flight(flight_date=dates[-1])] * 50 + [
        make_flight("NEW-AAA", flight_date=dates[-2])
    ]
    found = backtest_departures(make_table_df(spark, FLIGHTS, history + horizon))
    assert_rows(
        found.drop("departures"),
        [("AAA", date, float(date.isoweekday())) for date in dates[21:]],
    )


def compute_expected_ridge_effects(rows: pd.DataFrame) -> list[tuple]:
    rows = rows[~rows.cancelled]
    delay = rows.departure_delay.astype(float)
    carriers = pd.get_dummies(rows.airline)
    design = np.hstack([carriers, pd.get_dummies(rows.origin_airport)]).astype(float)
    # Whole minutes add up exactly, even with extreme delays among them, so the mean is taken off afterwards.
    deviations = design.T @ delay - design.sum(axis=0) * delay.mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]), deviations
    )
    return [
        (
            code,
            carriers[code].sum().item(),
            delay[carriers[code]].mean().item(),
            (delay.mean() + effect).item(),
        )
        for code, effect in zip(carriers, effects)
    ]


def test_adjusted_delays_solve_the_ridge_equations(spark, odd_dataset):
    expected = compute_expected_ridge_effects(
        pd.read_parquet(f"{odd_dataset}/flights.parquet")
    )
    assert_rows(queries.adjusted_airline_delay(spark, odd_dataset), expected)


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([make_flight(departure_delay=7)], id="one flight"),
        pytest.param(
            [make_flight(), make_flight(), make_flight("BBB-AAA", departure_delay=30)],
            id="one airline",
        ),
        pytest.param(
            [
                make_flight(),
                make_flight(),
                make_flight(airline="", departure_delay=-30),
            ],
            id="one airport",
        ),
    ],
)
def test_adjusted_delays_where_a_factor_never_varies(spark, rows):
    assert_rows(
        compute_adjusted_delays(make_table_df(spark, FLIGHTS, rows)),
        compute_expected_ridge_effects(pd.DataFrame(rows)),
    )


@pytest.mark.parametrize(
    ("module", "query"),
    [
        ("predictors", queries.predict_cancellation),
        ("regressions", queries.adjusted_airline_delay),
        ("peer_groups", queries.cluster_airports),
    ],
)
def test_a_fit_that_reaches_its_safety_limit_raises(
    spark, odd_dataset, monkeypatch, module, query
):
    monkeypatch.setattr(f"skyledger.plans.models.{module}._SAFETY_STEPS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        query(spark, odd_dataset)


def test_every_code_has_a_coefficient_of_its_own(spark):
    rows = [
        make_flight(f"S{n}-AAA", airline=f"X{n % 3}", cancelled=n % 5 == 0)
        for n in range(600)
    ]
    assert (
        len(
            CANCELLATION.fit(make_table_df(spark, FLIGHTS, rows))
            .stages[-1]
            .coefficients
        )
        == 603
    )


def test_adjusted_delays_with_a_hub(spark):
    rows = [
        make_flight(f"S{n % 7}-AAA", airline=f"X{n % 3}", departure_delay=n * n % 50)
        for n in range(40)
    ]
    rows += [make_flight("HUB-AAA", departure_delay=60)] * 40
    found = compute_adjusted_delays(make_table_df(spark, FLIGHTS, rows)).select(
        "airline", "adjusted_delay"
    )
    expected = {
        code: adjusted
        for code, *_, adjusted in compute_expected_ridge_effects(pd.DataFrame(rows))
    }
    assert dict(found.collect()) == pytest.approx(expected, abs=1e-6)


def test_every_airport_is_nearest_to_its_own_peer_group(spark, dataset, flights):
    found = (
        queries.cluster_airports(spark, dataset)
        .toPandas()
        .set_index("origin_airport")
        .sort_index()
    )
    traits = flights.assign(delayed=flights.departure_delay > 0).groupby(
        "origin_airport"
    )
    profiles = found[SHARES].to_numpy()
    centres = found.groupby("cluster_no")[SHARES].mean()
    squares = ((profiles[:, None] - centres.to_numpy()) ** 2).sum(axis=2)
    own = squares[np.arange(len(found)), found.cluster_no]
    np.testing.assert_allclose(
        profiles, traits[["delayed", "cancelled", "is_long_haul"]].mean()
    )
    assert list(centres.index) == [0, 1, 2, 3, 4]
    assert (own <= squares.min(axis=1) + 1e-9).all()
    assert own.sum() < 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_few_profiles_get_a_group_each(spark):
    rows = [
        make_flight("AAA-BBB"),
        make_flight("BBB-AAA"),
        make_flight("CCC-AAA", cancelled=True),
    ]
    found = airport_peer_groups(make_table_df(spark, FLIGHTS, rows)).select(
        "origin_airport", "cluster_no"
    )
    assert_rows(found, [("AAA", 0), ("BBB", 0), ("CCC", 1)])
