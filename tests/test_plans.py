"""Plan shapes: pruned scans, no Python in relational jobs, no unbounded Cartesian products."""

import contextlib
import io

import pytest
from tablework.plans import cities, mileage, registry, surveys, tournament
from tablework.sources.tables import read_table


def plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", [
    mileage.daily_vehicle_km, mileage.reset_aware_cumulative_km, mileage.zone_activity,
    mileage.top_vehicles_by_km, registry.registry_gap_by_key, cities.city_enrichment,
    tournament.countries_with_gaps, tournament.scorer_keeper_pairs,
    surveys.date_survey_responses,
])
def test_relational_jobs_stay_in_the_jvm(spark, sf001, job):
    text = plan(job(spark, sf001))
    for python_node in ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert python_node not in text
    assert "CartesianProduct" not in text


def test_daily_measures_scan_only_needed_columns(spark, sf001):
    text = plan(mileage.daily_vehicle_km(spark, sf001))
    assert "loaded_at" not in text and "data_attivazione" not in text


def test_filters_reach_the_scan(spark, sf001):
    text = plan(mileage.zone_activity(spark, sf001))
    assert "PushedFilters: [IsNotNull(data_attivazione)]" in text


def test_grand_total_joins_a_single_row(spark, sf001):
    text = plan(mileage.daily_category_totals(spark, sf001))
    assert "BroadcastNestedLoopJoin" in text and "CartesianProduct" not in text


def test_country_gaps_scan_the_lineups_once(spark, sf001):
    scans = [line for line in plan(tournament.countries_with_gaps(spark, sf001)).splitlines()
             if "Location" in line and "lineups.parquet" in line]
    assert len(scans) == 1


def test_only_countries_are_sent_whole_to_find_conceded_goals(spark, sf001):
    assert plan(tournament.goals_conceded_by_keeper(spark, sf001)).count("BroadcastExchange") == 1


def test_no_table_is_sent_whole_to_check_references(spark, sf001):
    tables = [read_table(spark, sf001, name) for name in ("players", "lineups", "matches", "match_events")]
    for flagged in tournament.flag_references(*tables):
        assert "BroadcastExchange" not in plan(flagged)


@pytest.mark.parametrize("report", ["own_goals_per_edition", "final_scorers"])
def test_no_table_is_sent_whole_for_reports_on_events(spark, sf001, report):
    assert "BroadcastExchange" not in plan(getattr(tournament, report)(spark, sf001))


def test_category_totals_scan_the_readings_once(spark, sf001):
    for job in (mileage.daily_category_totals, mileage.daily_category_running_totals):
        assert "vehicle_km_readings.parquet" not in plan(job(spark, sf001))  # read once for the kept totals


def test_top_k_limits_each_group_before_the_shuffle(spark, sf001):
    lines = plan(mileage.top_vehicles_by_km(spark, sf001)).splitlines()

    def first(text):
        return next(i for i, line in enumerate(lines) if text in line)

    final = first("WindowGroupLimit [categoria_veicolo")
    shuffle = first("Exchange hashpartitioning(categoria_veicolo#")
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    assert "Final" in lines[final]
    assert final < shuffle < partial
# Accent folding has no JVM built-in, so these run one Arrow-batched Python pass.
PYTHON_ALLOWED = {"city_match_normalized", "city_mention_variants"}
# The running totals' offsets are one window over one row per month or range.
UNPARTITIONED_WINDOW_ALLOWED = {"daily_category_running_totals", "distance_concentration"}


def _window_partition_specs(text):
    """Partition spec of every ``Window`` node ('' when unpartitioned).

    A window node prints as ``Window [exprs], [partition], [order]``; an empty group is left
    out, and an order spec is recognised by its ``ASC``/``DESC`` directions.
    """
    specs = []
    for line in text.splitlines():
        at = line.find("Window [")
        if at < 0 or "WindowGroupLimit" in line:
            continue
        groups, depth, start = [], 0, None
        for i, ch in enumerate(line[at + len("Window "):]):
            if ch == "[":
                if depth == 0:
                    start = i + 1
                depth += 1
            elif ch == "]":
                depth -= 1
                if depth == 0:
                    groups.append(line[at + len("Window ") + start: at + len("Window ") + i])
        if len(groups) == 3:
            specs.append(groups[1].strip())
        elif len(groups) == 2 and " ASC" not in groups[1] and " DESC" not in groups[1]:
            specs.append(groups[1].strip())
        else:
            specs.append("")
    return specs


def test_measures_are_read_without_a_lookup_per_character(spark, sf001):
    assert "translate(" not in plan(mileage.daily_vehicle_km(spark, sf001))
