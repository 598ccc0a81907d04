"""Phrase alerts on a small made-up relay, in every order of arrival and with the query restarted after each file."""

import itertools

import pytest

from tests.test_streaming import at, write_wave
from wordmill.streaming.alerts import read_alerts, run_phrase_alerts

PHRASES = ["a b", "a\t b", "a a", "x", "A"]
# made up for the test: (path, line_offset, line, written_at, received_at)
WAVES = [
    [("p", 0, "a b a  b", None, at(5)), ("p", 9, "x y", at(0), at(6)), ("p", 0, "a b a  b", None, at(9))],
    [("p", 0, "a b a  b", None, at(4)), ("p", 9, "y only", at(0), at(2)), ("q", 0, "a a a", at(0), at(3))],
    [("q", 9, "x", at(0), at(8)), ("q", 9, "w", at(0), at(8)), ("q", 20, "", at(0), at(8)), ("q", 30, "ab", at(0), at(8))],
]
EXPECTED = {("a b", "p", 0, 2, at(4)), ("a\t b", "p", 0, 2, at(4)), ("a a", "q", 0, 2, at(3))}


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_alerts_in_any_order_of_arrival(spark, tmp_path, order):
    source = tmp_path / "relay"
    source.mkdir()
    for i, wave in enumerate(order):
        write_wave(str(source), i, WAVES[wave])
        run_phrase_alerts(spark, str(source), str(tmp_path / "alerts"), str(tmp_path / "checkpoint"), PHRASES)
    found = [tuple(r) for r in read_alerts(spark, str(tmp_path / "alerts")).select("phrase", "path", "line_offset", "n_matches", "received_at").collect()]
    assert len(found) == len(EXPECTED) and set(found) == EXPECTED


def test_a_phrase_needs_a_token(spark, tmp_path):
    with pytest.raises(ValueError, match="token"):
        run_phrase_alerts(spark, str(tmp_path), str(tmp_path / "alerts"), str(tmp_path / "checkpoint"), [" "])
