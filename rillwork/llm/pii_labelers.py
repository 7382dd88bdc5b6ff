"""Labeling functions that vote on a candidate span: 1 for PII, -1 for not PII, 0 to abstain."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

Labeler = Callable[[Column], Column]

# Gazetteers: common given names, email providers, access key prefixes, and words that mark a
# capitalized word pair as a place, organization or title rather than a person.
GIVEN_NAMES = """
    Ahmed Alejandro Alice Ana Andrea Andreas Andrew Anna Anne Antonio Barbara Camille Carlos Carmen
    Catherine Charles Claire Daniel David Elena Elizabeth Emily Emma Fatima Francisco Hans Isabel
    James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Karen Klaus Laura Linda
    Lucas Lukas Manuel Maria María Marie Mary Matthew Michael Michel Mohammed Monika Nathalie
    Nicolas Olivia Patricia Paul Peter Philippe Pierre Priya Richard Robert Sabine Sarah Sophie
    Stefan Susan Thomas Ursula Wei William Wolfgang
""".split()
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail outlook proton yahoo".split()
KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ ghs_ rk_live_ sk_live_".split()
PUBLIC_ENTITY_WORDS = """
    Airport Avenue Bank Church City College Company Corporation County Foundation General Hospital
    Hotel Inc Institute Island Lake License Ltd Museum National Park Public River Road School
    Software Square Station Street The University
""".split()

# Context keywords that typically precede each PII kind, and those that precede non-PII numbers.
CONTEXT_PATTERNS = {
    "email": "contact|e-?mail|mail|reach me at|write to",
    "ip": "address|client|ip|logged in from",
    "card": "card|mastercard|visa",
    "phone": "call|call me at|call me on|cell|fax|mobile|phone|tel|telephone",
    "id_number": "social security|ssn|tax id",
    "name": "dear|dr|frau|herr|madame|mr|mrs|ms|my name|prof|señor|señora|signed|sincerely",
    "secret": "access_key|api_?key|bearer|passwd|password|pwd|secret|secret_key|token",
}
NON_PII_CONTEXT_PATTERN = (
    "build|checksum|commit|hash|invoice|isbn|model|order|part|serial|sku|version"
)

# Expected format of real values for each PII kind.
FORMAT_PATTERNS = {
    "email": r"(?i)(\.|dot[\])] ?)[a-z]{2,12}$",
    "ip": r"^(?!(0|10|127|192\.168|255)\.|[Ff][C-Fc-f])",
    "card": r"^[2-6]([ -]?[0-9]){12,18}$",
    "phone": r"^\+[1-9]|^\(?[2-9][0-9]{2}\)?[ .-]?[2-9][0-9]{2}[.-][0-9]{4}$",
    "id_number": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
}
PLACEHOLDER_PATTERN = r"(?i)^(\w+) \1$|(\w)(\W?\2){7}|1\W?2\W?3\W?4\W?5\W?6\W?7"


def strict_format(candidate: Column) -> Column:
    return candidate["base"].cast("int")


def usual_shape(candidate: Column) -> Column:
    matches_format = _matches_kind_pattern(candidate, "surface", FORMAT_PATTERNS)
    return when(matches_format, 1).when(~matches_format, -1).otherwise(0)


def filler(candidate: Column) -> Column:
    return -candidate["surface"].rlike(PLACEHOLDER_PATTERN).cast("int")


def personal_gazetteer(candidate: Column) -> Column:
    patterns = {
        "name": rf"^({'|'.join(GIVEN_NAMES)}) ",
        "email": rf"(?i)(@|at[\])] ?)({'|'.join(MAIL_PROVIDERS)})",
        "secret": rf"^({'|'.join(KEY_PREFIXES)})",
    }
    return when(_matches_kind_pattern(candidate, "surface", patterns), 1).otherwise(0)


def public_gazetteer(candidate: Column) -> Column:
    patterns = {"name": rf"\b({'|'.join(PUBLIC_ENTITY_WORDS)})\b"}
    return when(_matches_kind_pattern(candidate, "surface", patterns), -1).otherwise(0)


def personal_context(candidate: Column) -> Column:
    patterns = {
        kind: _build_context_regex(keywords)
        for kind, keywords in CONTEXT_PATTERNS.items()
    }
    return when(_matches_kind_pattern(candidate, "before", patterns), 1).otherwise(0)


def impersonal_context(candidate: Column) -> Column:
    return (
        -candidate["before"]
        .rlike(_build_context_regex(NON_PII_CONTEXT_PATTERN))
        .cast("int")
    )


# Each labeler's prior accuracy, which is re-estimated from the corpus during training.
LABELERS: Mapping[Labeler, float] = {
    strict_format: 0.95,
    usual_shape: 0.7,
    filler: 0.9,
    personal_gazetteer: 0.8,
    public_gazetteer: 0.9,
    personal_context: 0.85,
    impersonal_context: 0.9,
}


def _matches_kind_pattern(
    candidate: Column, field: str, patterns: Mapping[str, str]
) -> Column:
    """Return whether a field matches the pattern for the candidate's kind; null if it has none."""
    matches = (
        when(candidate["kind"] == k, candidate[field].rlike(p))
        for k, p in patterns.items()
    )
    return coalesce(*matches)


def _build_context_regex(keywords: str) -> str:
    return rf"(?iu)(?<!\p{{L}})({keywords})( number| no)?( is)?\W{{0,4}}$"
