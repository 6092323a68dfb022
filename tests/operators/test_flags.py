"""Test bitmap-based row flags against Python membership checks."""

import pytest

from tests.support.compare import assert_rows_equal
from wardledger.operators.flags import BROADCAST_BYTES, flag_rows

BOUNDARY_VALUES = [
    None,
    -(2**63),
    -1025,
    -1024,
    -65,
    -1,
    0,
    1,
    63,
    64,
    1023,
    1024,
    2**63 - 2,
    2**63 - 1,
]


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_flags_match_key_membership(spark, broadcast_bytes):
    keys = [(file, number) for file in ("a", "b", None) for number in BOUNDARY_VALUES]
    keys_by_flag = {"some": keys[::3] * 2, "others": keys[1::2], "none": []}

    def build_df(rows):
        return spark.createDataFrame(rows, "file string, number bigint")

    flag_dfs = {name: build_df(rows) for name, rows in keys_by_flag.items()}
    expected = [
        (*key, *[None not in key and key in rows for rows in keys_by_flag.values()])
        for key in keys
    ]
    assert_rows_equal(
        flag_rows(build_df(keys * 2), ["file", "number"], flag_dfs, broadcast_bytes),
        expected * 2,
    )
