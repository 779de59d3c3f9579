from hypothesis import given, settings
from hypothesis import strategies as st

from tidewatch.operators.spacing import SelectedRow, extend_chains


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-20, 40), min_size=1).map(sorted),
    st.integers(0, 25),
    st.integers(1, 8),
)
def test_last_selected_row_matches_sequential_scan(times, min_gap, chunk_size):
    positions = [2**60 - index for index in range(len(times))]
    chains = None
    for start in range(0, len(times), chunk_size):
        chains = extend_chains(
            chains,
            times[start : start + chunk_size],
            positions[start : start + chunk_size],
            min_gap,
        )

    assert chains.size == len(times)
    for deadline in [None, *range(times[0] - 1, times[0] + min_gap + 1)]:
        next_allowed_at, expected = deadline, None
        for index, time in enumerate(times):
            if next_allowed_at is None or time >= next_allowed_at:
                next_allowed_at = time + min_gap
                expected = SelectedRow(time, positions[index], len(times) - 1 - index)
        assert chains.last_pick(deadline) == expected


def test_chain_summary_size_is_bounded_by_min_gap():
    positions = list(range(100_000))
    assert (
        len(
            extend_chains(
                None, [position // 3 for position in positions], positions, 50
            ).ways
        )
        <= 51
    )
