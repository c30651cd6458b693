"""Generate counterfactual sentences by swapping identity terms."""

import re
from collections.abc import Iterator, Sequence

IdentityTerms = Sequence[Sequence[str]]

# Neutral terms for demographic groups. Terms in the same tuple are interchangeable.
IDENTITY_TERMS: IdentityTerms = (
    (
        "lesbian",
        "gay",
        "bisexual",
        "transgender",
        "trans",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
    ),
    ("woman", "man", "female", "male", "girl", "boy", "nonbinary"),
    (
        "women",
        "men",
        "girls",
        "boys",
        "lesbians",
        "gays",
        "immigrants",
        "refugees",
        "foreigners",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "latino",
        "arab",
        "indigenous",
        "immigrant",
    ),
    (
        "american",
        "mexican",
        "canadian",
        "indian",
        "chinese",
        "japanese",
        "russian",
        "nigerian",
    ),
    (
        "christian",
        "muslim",
        "jewish",
        "jew",
        "buddhist",
        "hindu",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "buddhists",
        "hindus",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)


class IdentityTermSwapper:
    """Finds sentences that contain an identity term and substitutes the other terms in its category."""

    def __init__(self, terms: IdentityTerms):
        self._alternatives = {
            term.lower(): [other.lower() for other in group if other != term]
            for group in terms
            for term in group
        }
        self._mention = re.compile(
            rf"\b(?:{'|'.join(map(re.escape, self._alternatives)) or '(?!)'})\b"
        )

    def pairs(self, text: str) -> Iterator[tuple[str, str, float]]:
        """Yield (sentence, counterfactual, weight) from lowercase text. Weights sum to 1 per sentence and term."""
        if self._alternatives.keys().isdisjoint(re.findall(r"\w+", text)):
            return
        for sentence in dict.fromkeys(re.split(r"[.!?\n]+", text)):
            for term in dict.fromkeys(self._mention.findall(sentence)):
                alternatives = self._alternatives[term]
                for alternative in alternatives:
                    yield sentence, alternative.join(
                        re.split(rf"\b{re.escape(term)}\b", sentence)
                    ), 1 / len(alternatives)
