"""The full lexicon and name file against plain Python versions of their rules.

All words, names and texts are made up for the tests.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from pulseboard.operators.name_entries import names_by_class
from pulseboard.sources.tables import read_table

SENSES = [
    (1, "good", "JJ", 0.6, 1.0),
    (2, "good", "NN", 0.8, 1.0),
    (3, "really", "RB", 0.2, 1.5),
    (4, "barely", "RB", -0.1, 0.5),
    (5, "awful", "JJ", -1.0, 1.2),
    (6, "great", "RB", 0.9, 2.0),
]


def plain_score(text, senses):
    """One assessment after another: [polarity, intensity, turned around]."""
    found, adverb, negation = [], False, False
    for token in re.findall(r"n't(?![^\W\d_])|[^\W\d_]+?(?=n't(?![^\W\d_]))|(?:[^\W\d_]|')+|!", (text or "").lower().replace("’", "'")):
        if token in senses:
            polarity, intensity, is_adverb = senses[token]
            if adverb:
                found[-1][0] = max(-1.0, min(1.0, polarity * found[-1][1]))
                found[-1][1] = intensity
            else:
                found.append([polarity, intensity, False])
            if negation:
                found[-1][1], found[-1][2] = 1 / found[-1][1], True
            adverb, negation = is_adverb, False
            continue
        if token in ("no", "not", "n't", "never"):
            negation = True
        elif len(token.replace("'", "")) > 1:
            negation = False
        if negation and adverb:
            found[-1][2], negation = True, False
        elif len(token) > 2:
            adverb = False
        if token == "!" and found:
            found[-1][0] = max(-1.0, min(1.0, found[-1][0] * 1.25))
    return sum(p * (-0.5 if turned else 1) for p, _, turned in found) / len(found) if found else 0.0


def test_names_with_conflicting_entries(spark):
    rows = [
        (1, "Ann", "F", [1, 2, 0]),
        (2, "Ann", "M", [9, 0, 0]),  # fewer countries
        (3, "Kim", "F", [1, 1, 0]),
        (4, "Kim", "?M", [0, 5, 1]),  # as many countries, more frequent
        (5, "Lou", "M", [2, 0, 0]),
        (6, "Lou", "F", [0, 2, 0]),  # alike, but later
        (7, "Ida", "F", [0, 0, 0]),  # used nowhere
        (8, "Bo+Li", "1F", [0, 1, 0]),
        (9, "Zoë", "?", [1, 1, 1]),
        (10, "Max", "M", [1, 1, 1]),
        (11, "Max", "M", [0, 0, 1]),  # replaces the entry before
        (12, "Max", "F", [1, 1, 0]),
        (13, "Odd", "X", [1, 1, 1]),  # unknown code
    ]
    found = names_by_class(spark.createDataFrame(rows, "entry_id bigint, name string, gender_code string, frequencies array<int>"))
    double = dict.fromkeys(["BoLi", "Bo Li", "Bo-Li"], "mostly_female")
    assert dict(map(tuple, found.collect())) == {"Ann": "female", "Kim": "mostly_male", "Lou": "male", "Zoë": "andy", "Max": "female"} | double
