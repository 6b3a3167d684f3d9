"""Host verdicts against a direct computation of the prior, on made-up hosts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from schedlens.llm import host_quality


def test_hosts_are_judged_by_shrunk_rates(spark):
    dice = random.Random(2)
    good = lambda: " ".join("".join(dice.choices("abcdefghij", k=6)) for _ in range(80))
    hosts = {"good": (2, 60), "fair": (12, 40), "bad": (42, 60), "tiny-bad": (1, 2), "tiny-good": (0, 1), None: (5, 20)}
    rows = []
    for host, (failed, n) in hosts.items():
        rows += [(len(rows) + i, "too short" if i < failed else good(), host, "a clashing column") for i in range(n)]
    judged = host_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, host string, kept string")).collect()
    failed, n = np.array(list(hosts.values()), float).T
    rate = failed.sum() / n.sum()
    between = (n * (failed / n - rate) ** 2).sum() - (len(n) - 1) * rate * (1 - rate)
    variance = between / (n.sum() - (n**2).sum() / n.sum())
    a, b = (share * (rate * (1 - rate) / variance - 1) for share in (rate, 1 - rate))
    assert len(judged) == len(rows)
    for row in judged:
        failures, documents = hosts[row.host]
        expected = (a + failures) / (a + b + documents)
        assert row.host_failure_rate == pytest.approx(expected)
        assert row.base_failed == (row.n_words < 50)
        assert row.kept == (not row.base_failed and expected <= host_quality.MAX_HOST_FAILURE_RATE)
    kept = {host: sum(r.kept for r in judged if r.host == host) for host in hosts}
    # One failure in two documents says little, 42 in 60 say much.
    assert kept == {"good": 58, "fair": 28, "bad": 0, "tiny-bad": 1, "tiny-good": 1, None: 15}
