from transitkit.operators import quarantine


def test_quarantine_reasons(spark):
    nan = float("nan")
    # made-up catalogue rows for the test
    rows = [
        (1, "r1", "CONFIRMED", -0.1, nan), (1, "r1", "CONFIRMED", -0.1, nan), (1, "r1", "CONFIRMED", -0.1, nan),
        (2, "r1", "confirmed", -0.1, 1.0),
        (3, "r1", None, -0.1, 1.0),
        (4, "r2", "CANDIDATE", 0.2, 1.0),
        (5, "r2", "FALSE POSITIVE", None, None), (5, "r2", "FALSE POSITIVE", None, None),
        (6, "r2", "NOT DISPOSITIONED", -0.3, 2.0),
    ]
    df = spark.createDataFrame(rows, "rowid long, koi_tce_delivname string, koi_disposition string, "
                                     "koi_ror_err2 double, x double")
    got = sorted(((r.rowid, r.reason, r.raw_disposition) for r in quarantine.quarantine(df).collect()), key=repr)
    expected = sorted([
        (1, "repeated_row", "CONFIRMED"), (1, "repeated_row", "CONFIRMED"),
        (2, "label_unknown", "confirmed"),
        (3, "label_null", None),
        (4, "lower_error_positive", "CANDIDATE"),
        (5, "repeated_row", "FALSE POSITIVE"),
    ], key=repr)
    assert got == expected
    counts = {r.reason: r.n_rows for r in quarantine.reason_counts(quarantine.quarantine(df)).collect()}
    assert counts == {"repeated_row": 3, "label_unknown": 1, "label_null": 1, "lower_error_positive": 1}
