"""Wardrobe profiles on hand-made rows."""

from __future__ import annotations

from outfitry.operators import profiling

from .test_outfit_cases import raw


def test_quality_report_and_duplicates(spark):
    rows = [{"user_id": "U1", "clothing_id": "7", "material": "NA", "color": " "},
            {"user_id": "U1", "clothing_id": "7", "material": "NA", "color": " "},
            {"user_id": "U1", "clothing_id": "7", "material": "Silk ", "color": "Dark"},
            {"user_id": "U1", "clothing_id": "007", "material": None, "color": ""},
            {"user_id": "U2", "clothing_id": None, "material": "null", "color": "\tLight"}]
    df = raw(spark, rows)
    rep = {r.column_name: r for r in profiling.quality_report(df).collect()}
    assert len(rep) == 15 and all(r.n_rows == 5 for r in rep.values())
    m = rep["material"]
    assert (m.n_null, m.n_blank, m.n_padded, m.n_null_token, m.n_distinct) == (1, 0, 1, 3, 3)
    c = rep["color"]
    assert (c.n_null, c.n_blank, c.n_padded, c.n_null_token, c.n_distinct) == (0, 3, 1, 0, 4)
    assert rep["age"].n_null == 5 and rep["age"].n_distinct == 0
    dups = [tuple(r) for r in profiling.garment_duplicates(df).collect()]
    assert dups == [("U1", "7", 3, 2, True)]
