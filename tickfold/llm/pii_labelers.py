"""Labeling functions for candidate PII spans, and the label model that estimates their accuracies.

A labeler votes 1 for PII, -1 for non-PII, or 0 to abstain. Accuracies are estimated from labeler
agreement alone, without ground truth, as in data programming (Ratner et al., 2016).
"""

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tickfold.llm.pii_patterns import CandidateKind

# Common given and family names in English, German, French and Spanish.
GIVEN_NAMES = frozenset(
    """alice ana andreas anna antonio barbara carlos carmen charles claire daniel david elizabeth
    emma françois hans isabel james jane jean jennifer john jose josé juan julia karen klaus laura
    linda luis manuel maria marie maría mary michael monika nathalie patricia paul peter pierre
    richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang""".split()
)
FAMILY_NAMES = frozenset(
    """anderson becker bernard brown davis dubois dupont durand fernández fischer garcia garcía
    gonzález hoffmann jackson johnson jones lee leroy lopez lópez martin martínez meyer miller moore
    moreau müller petit pérez rodriguez rodríguez schmidt schneider smith sánchez taylor thompson
    wagner weber williams wilson""".split()
)
# Street suffixes, and words that indicate a place or an organisation.
STREET_WORDS = frozenset(
    "ave avenue blvd boulevard court drive lane rd road st street way".split()
)
INSTITUTION_WORDS = frozenset(
    """bank city college commons company corporation county foundation general hospital hotel inc
    institute license ltd new park public school street the united university""".split()
)
# Prefixes of the major card networks, and common top-level domains.
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
TOP_LEVEL_DOMAINS = frozenset("com de edu es fr gov io net org uk".split())
# Context words indicating that the following number is a non-personal identifier.
IMPERSONAL_CUES = frozenset(
    "build invoice isbn order serial sku ticket tracking version".split()
)


class Candidate(NamedTuple):
    """A candidate span with its text, lowercase words, context words and adjacent characters."""

    kind: CandidateKind
    text: str
    words: list[str]
    before: list[str]
    after: list[str]
    touching: str


class Labeler(NamedTuple):
    """A labeling function and its prior accuracy."""

    vote: Callable[[Candidate], int]
    prior_accuracy: float


def regex_check(span: Candidate) -> int:
    """Vote on whether the span passes checksum or range validation, if its kind has any."""
    return 2 * span.kind.is_valid(span.text) - 1 if span.kind.is_valid else 0


def regex_layout(span: Candidate) -> int:
    """Vote on whether the span matches the standard format, if its kind has one."""
    return (
        2 * bool(re.fullmatch(span.kind.layout, span.text)) - 1
        if span.kind.layout
        else 0
    )


def regex_filler(span: Candidate) -> int:
    """Vote against placeholders that consist of a single repeated word or character."""
    parts = span.words if span.kind.name == "name" else "".join(span.words)
    return -(len(parts) > 1 and len(set(parts)) == 1)


def gazetteer_start(span: Candidate) -> int:
    """Vote for spans that start with a known given name or card network prefix."""
    if span.kind.name == "card_number":
        return int(span.text.startswith(CARD_PREFIXES))
    return int(span.kind.name == "name" and span.words[0] in GIVEN_NAMES)


def gazetteer_end(span: Candidate) -> int:
    """Vote for spans that end with a known family name or top-level domain."""
    gazetteer = {"name": FAMILY_NAMES, "masked_email": TOP_LEVEL_DOMAINS}.get(
        span.kind.name, ()
    )
    return int(span.words[-1] in gazetteer)


def gazetteer_place(span: Candidate) -> int:
    """Vote on addresses by street suffix, and against names of places or organisations."""
    if span.kind.name == "address":
        return 1 if span.words[-1] in STREET_WORDS else -1
    return -(span.kind.name == "name" and not INSTITUTION_WORDS.isdisjoint(span.words))


def context_cue(span: Candidate) -> int:
    """Vote for spans preceded by a cue word for their kind."""
    return int(not set(span.kind.cues.split()).isdisjoint(span.before))


def context_impersonal(span: Candidate) -> int:
    """Vote against spans preceded by a non-personal cue or embedded in a longer identifier."""
    is_embedded = any(char.isalnum() or char in "_/" for char in span.touching)
    return -(is_embedded or not IMPERSONAL_CUES.isdisjoint(span.before))


LABELERS = (
    Labeler(regex_check, 0.97),
    Labeler(regex_layout, 0.85),
    Labeler(regex_filler, 0.99),
    Labeler(gazetteer_start, 0.72),
    Labeler(gazetteer_end, 0.72),
    Labeler(gazetteer_place, 0.9),
    Labeler(context_cue, 0.88),
    Labeler(context_impersonal, 0.99),
)

# Weight of the prior accuracy, as a pseudo-count of votes.
_PRIOR_VOTES = 20


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def vote_weights(accuracies: np.ndarray) -> np.ndarray:
    """Return the contribution of each labeler's vote to the log odds of PII."""
    return np.log(accuracies / (1 - accuracies))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray, iterations: int = 200
) -> np.ndarray:
    """Estimate labeler accuracies with expectation-maximisation.

    `votes` holds the distinct vote patterns and `counts` their frequencies. Labeler errors are
    assumed to be independent. Accuracies are floored at 0.5, since swapping the two classes would
    otherwise fit equally well. A labeler that never overlaps with another keeps its prior.
    """
    accuracies = priors
    num_votes = counts @ np.abs(votes)
    for _ in range(iterations):
        pii_probs = sigmoid(votes @ vote_weights(accuracies))
        num_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        accuracies = np.maximum(
            (num_correct + _PRIOR_VOTES * priors) / (num_votes + _PRIOR_VOTES), 0.5
        )
    return accuracies
