"""Naive reference implementations of the text metrics, used to validate the Spark jobs."""

import json
import math
import re
from difflib import SequenceMatcher

import numpy as np


def words(text):
    return re.findall(r"\w+", (text or "").lower())


def number(text):
    try:
        return float(text) if math.isfinite(float(text)) else None
    except (TypeError, ValueError):
        return None


class JsonNumber(str):
    """A JSON number that preserves its original text representation."""


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def compact_json(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{compact_json(key)}:{compact_json(item)}"
                for key, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact_json, value)) + "]"
    return (
        str(value)
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def to_json_text(value):
    return value if value is None or isinstance(value, str) else compact_json(value)


def lcs_lengths(text, candidates):
    """Compute longest common subsequence lengths against equal-length candidates by row-wise dynamic programming."""
    code_points = np.array(
        [[ord(char) for char in candidate] for candidate in candidates]
    )
    dp_row = np.zeros((len(candidates), code_points.shape[1] + 1), int)
    for char in text:
        extended = np.where(code_points == ord(char), dp_row[:, :-1] + 1, dp_row[:, 1:])
        dp_row[:, 1:] = np.maximum.accumulate(extended, axis=1)
    return dp_row[:, -1].tolist()


def ratio(a, b):
    return round(200 * lcs_lengths(a, [b])[0] / (len(a) + len(b))) if a and b else 0


def partial_ratio(a, b):
    shorter, longer = sorted((a, b), key=len)
    windows = [
        longer[start : start + len(shorter)]
        for start in range(len(longer) - len(shorter) + 1)
    ]
    return (
        round(100 * max(lcs_lengths(shorter, windows)) / len(shorter)) if shorter else 0
    )


def sort_ratio(a, b):
    return ratio(" ".join(sorted(a.split())), " ".join(sorted(b.split())))


def set_ratio(a, b):
    tokens_a = set(a.split())
    tokens_b = set(b.split())
    intersection = sorted(tokens_a & tokens_b)
    common, text_a, text_b = (
        " ".join(intersection + sorted(diff))
        for diff in (set(), tokens_a - tokens_b, tokens_b - tokens_a)
    )
    return max(ratio(common, text_a), ratio(common, text_b), ratio(text_a, text_b))


def find_closest_matches(term, candidates, cutoff, limit):
    scored = [
        (SequenceMatcher(None, candidate, term, autojunk=False).ratio(), candidate)
        for candidate in candidates
    ]
    return [
        (candidate, score)
        for score, candidate in sorted(scored, reverse=True)[:limit]
        if score >= cutoff
    ]


def parse_lexicon_vectors(lexicon):
    parsed = {
        entry["word"]: [number(token) for token in (entry["vector_text"] or "").split()]
        for entry in lexicon
    }
    return {
        word: np.array(vector)
        for word, vector in parsed.items()
        if len(vector) == 40 and None not in vector
    }
