"""Champion/challenger decisions and metrics documents."""

import datetime as dt

from aerocast.operators import gate


def _docs(spark, rows):
    # made-up metrics documents for the test
    df = spark.createDataFrame(
        rows, "doc_id bigint, station_id bigint, role string, model_version string, trained_at timestamp, body string"
    )
    return gate.metrics_docs(df)


def _doc(mae):
    return '{"model": {"test": {"mae": %s, "rmse": 1.0}}}' % mae


T0, T1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)


def _decide(spark, champion, challenger):
    rows = [(2, 1, "challenger", "m", T1, challenger)]
    if champion is not None:
        rows.append((1, 1, "champion", "m", T0, champion))
    return gate.promotion_gate(_docs(spark, rows)).first()


def test_promote_within_tolerance(spark):
    assert _decide(spark, _doc(4.0), _doc(3.5)).promote
    assert _decide(spark, _doc(4.0), _doc(4.16)).promote
    r = _decide(spark, _doc(4.0), _doc(4.5))
    assert r.promote is False and r.decision == "reject"
    assert abs(r.delta_pct - 12.5) < 1e-9


def test_no_champion_promotes(spark):
    r = _decide(spark, None, _doc(3.0))
    assert r.promote and r.decision == "promote" and r.champion_mae is None and r.delta_pct is None


def test_malformed_documents(spark):
    r = _decide(spark, '{"model": {}}', _doc(3.0))
    assert r.decision == "malformed" and r.promote is None
    r = _decide(spark, _doc(3.0), '{"model": {"test": {"mae": 3.0')
    assert r.decision == "malformed"


def test_nan_never_promotes(spark):
    assert _decide(spark, _doc(4.0), _doc("NaN")).promote is False
    assert _decide(spark, _doc("NaN"), _doc(1.0)).promote is False


def test_zero_champion(spark):
    r = _decide(spark, _doc(0.0), _doc(0.0))
    assert r.promote and r.delta_pct is None
    assert _decide(spark, _doc(0.0), _doc(0.1)).promote is False


def test_metrics_docs_flags(spark):
    docs = _docs(spark, [
        (1, 1, "champion", "m", T0, _doc("NaN")),
        (2, 1, "champion", "m", T0, "[1, 2]"),
        (3, 1, "champion", "m", T0, '{"model": {"test": {"mae": "x"}}}'),
        (4, 1, "champion", "m", T0, _doc(2.5)),
    ]).orderBy("doc_id").collect()
    assert [d.malformed for d in docs] == [False, True, True, False]
    assert docs[0].test_mae != docs[0].test_mae
    assert docs[3].test_mae == 2.5 and docs[3].test_rmse == 1.0


def test_missing_metrics_path_reads_as_no_documents(spark, tmp_path):
    docs = gate.read_metrics_documents(spark, str(tmp_path / "absent"))
    assert docs.count() == 0
    assert gate.promotion_gate(gate.metrics_docs(docs)).count() == 0
