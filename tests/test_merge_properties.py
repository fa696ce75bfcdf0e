"""Property: folding plays into the users table batch by batch, in any split and order and
with repeated batches, equals one merge of all plays."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.plans import music

PLAY_SCHEMA = ("user_id bigint, first_name string, last_name string, gender string, "
               "level string, ts bigint, session_id bigint, item_in_session bigint")

play = st.tuples(
    st.integers(1, 4),                      # user
    st.sampled_from(["free", "paid"]),      # level
    st.integers(0, 50),                     # ts
    st.integers(1, 3),                      # session
    st.integers(0, 5),                      # item
)


def _rows(plays):
    # Made-up users; names depend on the play so "first play wins" is observable.
    return [(u, f"N{u}-{ts}", "L", "F", lvl, ts, s, i) for u, lvl, ts, s, i in plays]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(play, min_size=1, max_size=25), st.randoms(use_true_random=False))
def test_users_merge_is_order_free_and_idempotent(spark, plays, rnd):
    keys = {}  # one play per (ts, session, item): equal keys are copies of one play
    for p in plays:
        keys.setdefault((p[2], p[3], p[4]), p)
    plays = list(keys.values())
    whole = music.merge_users(music.empty_user_state(spark),
                              spark.createDataFrame(_rows(plays), PLAY_SCHEMA))
    expected = sorted(tuple(r) for r in whole.select(*music.USER_COLUMNS).collect())

    shuffled = plays[:]
    rnd.shuffle(shuffled)
    cut = rnd.randint(0, len(shuffled))
    batches = [shuffled[:cut], shuffled[cut:], shuffled[:cut]]  # the last one is replayed
    state = music.empty_user_state(spark)
    for batch in batches:
        state = music.merge_users(state, spark.createDataFrame(_rows(batch), PLAY_SCHEMA))
    got = sorted(tuple(r) for r in state.select(*music.USER_COLUMNS).collect())
    assert got == expected
