import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm import arrays


@settings(deadline=None)
@given(items=st.lists(st.binary(max_size=20), max_size=8), block=st.integers(1, 50))
def test_histograms_are_independent_of_block_size(items, block):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(arrays, "_COUNTED_AT_ONCE", block)
        counts = arrays.compute_histograms(
            *arrays.to_byte_buffer(pa.array(items, pa.binary())), 256
        )
    assert counts.tolist() == [
        [item.count(byte) for byte in range(256)] for item in items
    ]
