"""Tests for the two Markov chain reports against a dense linear solve over journeys built in plain Python."""

from collections import Counter
from itertools import groupby

from tallymill.plans.web import reports, sql
from tests.support import (
    assert_same_rows,
    solve_hitting_probabilities,
    make_event,
    collect_rows,
    run_sql,
    write_inputs,
)

START = ("start",)
BUY = ("buy",)
LEAVE = ("leave",)


def test_page_purchase_probability_matches_markov_chain_solution(spark, folder):
    transitions = [
        (page, (BUY if purchased else LEAVE) if next_page is None else next_page)
        for page, next_page, purchased in collect_rows(
            run_sql(folder, sql.TRANSITIONS_UNTIL_PURCHASE)
        )
    ]
    probabilities = solve_hitting_probabilities(BUY, Counter(transitions))
    expected = [
        (page, views, probabilities[page])
        for page, views in Counter(page for page, _ in transitions).items()
    ]
    actual = collect_rows(reports.web_page_purchase_chance(spark, folder))
    assert_same_rows(actual, expected)
    assert all(
        probability == 0
        for page, _, probability in actual
        if abs(probabilities[page]) < 1e-14
    )


def test_removal_effect_matches_chain_solved_without_each_medium(spark, folder):
    ordered_sessions_sql = f"SELECT user_pseudo_id, medium, purchased FROM ({sql.SESSIONS}) ORDER BY 1, start_timestamp, session_id"
    sessions = collect_rows(run_sql(folder, ordered_sessions_sql))
    transition_counts = Counter()
    for _, visitor_sessions in groupby(sessions, lambda session: session[0]):
        state = START
        for _, medium, purchased in visitor_sessions:
            transition_counts.update(
                [(state, medium), (medium, BUY)] if purchased else [(state, medium)]
            )
            state = START if purchased else medium
        transition_counts.update([] if state == START else [(state, LEAVE)])

    def get_probability_without(removed_state) -> float:
        return solve_hitting_probabilities(
            BUY,
            {
                transition: n
                for transition, n in transition_counts.items()
                if transition[0] != removed_state
            },
        )[START]

    session_counts = Counter(medium for _, medium, _ in sessions)
    effects = {
        medium: 1 - get_probability_without(medium) / get_probability_without(LEAVE)
        for medium in session_counts
    }
    purchase_count = sum(purchased for _, _, purchased in sessions)
    expected = [
        (m, session_counts[m], effect, purchase_count * effect / sum(effects.values()))
        for m, effect in effects.items()
    ]
    assert_same_rows(reports.web_channel_removal_effect(spark, folder), expected)


def test_non_converting_medium_gets_exactly_zero_attribution(spark, tmp_path):
    page_views = [
        make_event("u", 1, "page_view", medium="email"),
        make_event("u", 2, "page_view", medium="email"),
    ]
    no_purchase_dir = write_inputs(tmp_path / "a", web_events=page_views)
    one_purchase_dir = write_inputs(
        tmp_path / "b",
        web_events=[*page_views, make_event("v", 1, "purchase", medium=None)],
    )
    assert collect_rows(reports.web_channel_removal_effect(spark, no_purchase_dir)) == [
        ("email", 2, 0.0, 0.0)
    ]
    assert set(
        collect_rows(reports.web_channel_removal_effect(spark, one_purchase_dir))
    ) == {
        ("email", 2, 0.0, 0.0),
        (None, 1, 1.0, 1.0),
    }
