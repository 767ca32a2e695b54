"""Column rules that clean and normalise single registry fields.

Each function maps column expressions to a column expression, so the rules
run inside whole-stage code generation and can be reused in any projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxledger import vocab
from rxledger.functions.text import _col, round_half_even, strip_ws, title_case


def lookup_or_keep(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Exact, case-sensitive lookup; values not in the map are returned unchanged."""
    c = _col(c)
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(table, c), c)


def clean_drug_name(c: Column | str, noise: Sequence[str] = vocab.NOISE_DRUG_NAMES) -> Column:
    """Strip and title-case a drug name; noise names become null, '' stays ''."""
    cleaned = title_case(strip_ws(c))
    return F.when(~cleaned.isin(*noise), cleaned)


def clean_event_name(c: Column | str) -> Column:
    """Strip, lower-case and title-case an adverse event name; the literal nan becomes null."""
    cleaned = title_case(F.lower(strip_ws(c)))
    return F.nullif(cleaned, F.lit("Nan"))


def approval_flag(c: Column | str, dtype: str, tokens: Sequence[str] = vocab.APPROVAL_TOKENS) -> Column:
    """Regulatory approval as a non-null boolean. Booleans are kept, numbers are
    true when non-zero (NaN is false), text is true when its lower-cased,
    unstripped form is one of ``tokens``; null is false."""
    c = _col(c)
    if dtype == "boolean":
        flag = c
    elif dtype in ("double", "float"):
        flag = F.when(~F.isnan(c), c != 0)
    elif dtype in ("int", "bigint", "smallint", "tinyint") or dtype.startswith("decimal"):
        flag = c != 0
    else:
        flag = F.lower(c.cast("string")).isin(*tokens)
    return F.coalesce(flag, F.lit(False))


def serious_flag(c: Column | str, tokens: Sequence[str] = vocab.SERIOUS_TOKENS) -> Column:
    """True exactly when the lower-cased, unstripped text is a seriousness token."""
    return F.coalesce(F.lower(_col(c).cast("string")).isin(*tokens), F.lit(False))


def nct_id(study_id: Column | str) -> Column:
    """The study id when it is a ClinicalTrials.gov id, else null."""
    s = _col(study_id)
    return F.when(s.startswith("NCT"), s)


def registry_label(study_id: Column | str, prefixes=vocab.REGISTRY_PREFIXES) -> Column:
    """Registry of a study from the first matching case-sensitive id prefix."""
    s = _col(study_id)
    out = F.when(s.isNull(), F.lit(vocab.REGISTRY_UNKNOWN))
    for prefix, label in prefixes:
        out = out.when(s.startswith(prefix), F.lit(label))
    return out.otherwise(F.lit(vocab.REGISTRY_OTHER))


def normalize_phase(c: Column | str, mapping: Mapping[str, str] = vocab.PHASE_MAP) -> Column:
    return lookup_or_keep(c, mapping)


def normalize_status(c: Column | str, mapping: Mapping[str, str] = vocab.STATUS_MAP) -> Column:
    return lookup_or_keep(c, mapping)


def normalize_sex(c: Column | str, mapping: Mapping[str, str] = vocab.SEX_MAP) -> Column:
    return lookup_or_keep(c, mapping)


def phase_rank(trial_phase: Column | str, order: Sequence[str] = vocab.PHASE_ORDER) -> Column:
    """1-based position of a normalised phase in development order; null if unordered."""
    table = F.create_map(*[F.lit(x) for i, p in enumerate(order) for x in (p, i + 1)])
    return F.try_element_at(table, _col(trial_phase))


def age_range(lo: Column | str, hi: Column | str, sentinels: Sequence[str] = vocab.AGE_SENTINELS) -> Column:
    """Join the usable age bounds with ' - ', minimum first; null when none is usable."""

    def usable(x):
        s = strip_ws(_col(x).cast("string"))
        return F.when(~s.isin(*sentinels), s)

    return F.nullif(F.concat_ws(" - ", usable(lo), usable(hi)), F.lit(""))


def event_frequency(affected: Column | str, at_risk: Column | str) -> Column:
    """Percentage of at-risk subjects affected, rounded half-to-even to two
    decimals and capped at 100. Both inputs are already numbers (see
    ``lenient_number``). A zero denominator gives 100 for a positive count and
    null otherwise."""
    a = _col(affected).cast("double")
    r = _col(at_risk).cast("double")
    pct = round_half_even(F.try_divide(a, r) * F.lit(100.0), 2)
    capped = F.when(pct > 100, F.lit(100.0)).otherwise(pct)
    return F.when(r == 0, F.when(a > 0, F.lit(100.0))).otherwise(capped)


def is_publication(relation_type: Column | str, words: Sequence[str] = vocab.PUBLICATION_WORDS) -> Column:
    """Whether a relation type names a publication link; null types are not."""
    t = F.lower(_col(relation_type).cast("string"))
    hit = F.lit(False)
    for w in words:
        hit = hit | t.contains(w)
    return F.coalesce(hit, F.lit(False))


def is_drug_intervention(intervention_type: Column | str, word: str = vocab.DRUG_INTERVENTION_WORD) -> Column:
    """Whether an intervention type names a drug arm; null types do not."""
    return F.coalesce(F.upper(_col(intervention_type).cast("string")).contains(word), F.lit(False))
