"""Periodic runs against a search of every period, on small texts made up for the tests."""

import random

import pytest

from rowsift.llm.periodic_runs import collapse_runs, find_runs, without_repeats


def all_runs(words, min_length, min_exponent):
    found = []
    for period in range(1, len(words) // 2 + 1):
        first = 0
        while first + period < len(words):
            end = first
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[first:end + period]
            smallest = not any(all(a == b for a, b in zip(run, run[p:])) for p in range(1, period))
            if len(run) >= max(min_length, min_exponent * period) and smallest:
                found.append((first, len(run), period))
            first = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize(("min_length", "min_exponent"), [(1, 2), (9, 2), (6, 3), (24, 3)])
def test_runs_equal_those_of_every_period(min_length, min_exponent):
    draw = random.Random(min_length)
    for _ in range(1500):
        words = [b"%d" % draw.randint(1, draw.choice([1, 2, 3])) for _ in range(draw.randint(0, 60))]
        if draw.random() < 0.5 and words:
            first = draw.randrange(len(words))
            period = 1 + (len(words) - first) // draw.randint(2, 8)
            words = [word if i < first else words[first + (i - first) % period] for i, word in enumerate(words)]
        assert find_runs(words, min_length, min_exponent) == all_runs(words, min_length, min_exponent)


def test_one_period_of_each_run_stays():
    words = list("xabababy")
    assert without_repeats(words, [(1, 6, 2)]) == list("xaby")


def test_texts_collapse(spark):
    rows = [(1, "so " + "on and " * 20 + "off", "x"), (1, "so\ton\nand", "x"), (2, None, "x"), (None, "", None), (3, "a b " * 30, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    found = {(r.doc_id, r.n_words): (r.collapsed, [tuple(run) for run in r.runs]) for r in collapse_runs(docs).collect()}
    assert found == {(1, 42): ("so on and off", [(1, 40, 2)]), (1, 3): ("so on and", []), (2, 0): ("", []), (None, 0): ("", []),
                     (3, 30): ("a b", [(0, 30, 1)])}
    assert collapse_runs(docs.limit(0)).count() == 0
