import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.parcels import PayloadEncoder, decode_hashes, decode_integers

INTEGERS = st.integers(-(2**63), 2**63 - 1) | st.integers(-70, 70)


@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 300, 2**24]), INTEGERS, INTEGERS)),
    st.integers(0, 3),
)
@settings(database=None, deadline=None, max_examples=500)
def test_sliced_payloads_round_trip_in_order(entries, offset):
    destinations, *columns = np.array(entries, np.int64).reshape(-1, 3).T
    encoder = PayloadEncoder(destinations)
    assert encoder.destinations.tolist() == sorted(set(destinations))
    entries_by_payload = [
        [values for entry_dest, *values in entries if entry_dest == dest]
        for dest in encoder.destinations[offset:]
    ]
    expected = sum(entries_by_payload, [])

    integers, counts = decode_integers(
        pa.chunked_array([encoder.integers(*columns)[offset:]]), 2
    )
    assert integers.T.tolist() == expected and counts.tolist() == list(
        map(len, entries_by_payload)
    )
    hashes = decode_hashes(
        pa.chunked_array([encoder.hashes(columns[0].view(np.uint64))[offset:]] * 2)
    )
    assert hashes.view(np.int64).tolist() == [first for first, _ in expected] * 2


def test_small_deltas_encode_to_one_byte_each():
    (payload,) = (
        PayloadEncoder(np.zeros(1000, np.int64))
        .integers(10**15 + 3 * np.arange(1000))
        .to_pylist()
    )
    assert len(payload) < 1010
