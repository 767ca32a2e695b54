"""Vocabularies and limits used by the cleaning and extraction rules.

Every list below is ordered: where rules can overlap, the earlier entry wins.
All of them are plain data so that callers can pass their own variants to the
functions that use them.
"""

from __future__ import annotations

# Cleaned drug names that mean "no real drug" and are turned into null.
NOISE_DRUG_NAMES = ("Nan", "Placebo", "Not Specified", "Unknown", "Other", "Na", "None", "N/A")

# Study id prefix -> registry label, tried in this order (case-sensitive).
REGISTRY_PREFIXES = (
    ("NCT", "clinicaltrials.gov"),
    ("EUCTR", "eu_clinical_trials"),
    ("JPRN", "japan_registry"),
    ("ACTRN", "australia_nz"),
    ("ISRCTN", "isrctn"),
    ("ChiCTR", "china_registry"),
    ("KCT", "korea_registry"),
    ("CTRI", "india_registry"),
    ("DRKS", "german_registry"),
    ("IRCT", "iran_registry"),
)
REGISTRY_OTHER = "other"
REGISTRY_UNKNOWN = "unknown"

# Raw phase spelling -> Roman-numeral phase. Values not listed pass through unchanged.
PHASE_MAP = {
    "PHASE1": "I",
    "PHASE2": "II",
    "PHASE3": "III",
    "PHASE4": "IV",
    "PHASE1/PHASE2": "I/II",
    "PHASE2/PHASE3": "II/III",
    "EARLY_PHASE1": "Early I",
    "Phase 1": "I",
    "Phase 2": "II",
    "Phase 3": "III",
    "Phase 4": "IV",
    "Phase 1/Phase 2": "I/II",
    "Phase 2/Phase 3": "II/III",
    "Early Phase 1": "Early I",
}

# Normalised phases from earliest to latest development stage.
PHASE_ORDER = ("Early I", "I", "I/II", "II", "II/III", "III", "IV")

# Registry status code -> display label. Values not listed pass through unchanged.
STATUS_MAP = {
    "COMPLETED": "Completed",
    "RECRUITING": "Recruiting",
    "ACTIVE_NOT_RECRUITING": "Active, not recruiting",
    "TERMINATED": "Terminated",
    "WITHDRAWN": "Withdrawn",
    "SUSPENDED": "Suspended",
    "NOT_YET_RECRUITING": "Not yet recruiting",
    "UNKNOWN_STATUS": "Unknown",
    "ENROLLING_BY_INVITATION": "Enrolling by invitation",
    "NO_LONGER_AVAILABLE": "No longer available",
    "TEMPORARILY_NOT_AVAILABLE": "Temporarily not available",
    "APPROVED_FOR_MARKETING": "Approved for marketing",
    "AVAILABLE": "Available",
    "WITHHELD": "Withheld",
}

# Status codes of studies that stopped early.
STOPPED_STATUSES = ("TERMINATED", "WITHDRAWN")

# Eligibility sex codes -> display labels; other values pass through unchanged.
SEX_MAP = {"ALL": "All", "MALE": "Male", "FEMALE": "Female"}

# Age bounds that mean "no bound" after stripping.
AGE_SENTINELS = ("", "nan", "None", "N/A")

# Lower-cased approval texts that mean "approved".
APPROVAL_TOKENS = ("true", "1", "yes", "approved")

# Lower-cased seriousness texts that mean "serious".
SERIOUS_TOKENS = ("true", "1", "yes", "y", "serious")

# Intervention types containing this word (upper-cased) are drug arms.
DRUG_INTERVENTION_WORD = "DRUG"

# Relation types (lower-cased) containing any of these words are publication links.
PUBLICATION_WORDS = ("pubmed", "publication", "paper", "reference", "pmid")

# Dose units, tried in this order at each position of the text.
DOSE_UNITS = ("mg/kg", "mg/m2", "mg", "mcg", "µg", "ug", "g", "ml", "iu", "units", "unit", "mmol")

# Administration routes and their whole-word synonyms, in priority order.
ROUTE_RULES = (
    ("IV", ("iv", "intravenous", "infusion")),
    ("Oral", ("oral", "po", "tablet", "capsule", "orally")),
    ("Subcutaneous", ("sc", "subcutaneous", "subq", "sq")),
    ("Intramuscular", ("im", "intramuscular")),
    ("Topical", ("topical", "cream", "ointment", "transdermal")),
    ("Intrathecal", ("intrathecal", "it")),
    ("Inhalation", ("inhalation", "inhaled", "nebulized")),
)

# Dosing schedules and their whole-word phrases, in priority order.
FREQUENCY_RULES = (
    ("QD (daily)", ("daily", "qd", "once daily", "once a day", "q24h")),
    ("BID", ("bid", "twice daily", "2x daily", "b.i.d")),
    ("TID", ("tid", "three times daily", "3x daily")),
    ("Weekly", ("weekly", "qw", "once weekly", "q7d")),
    ("Q2W", ("q2w", "every 2 weeks", "biweekly", "every two weeks", "every 14 days")),
    ("Q3W", ("q3w", "every 3 weeks", "every three weeks", "every 21 days")),
    ("Q4W", ("q4w", "monthly", "every 4 weeks", "every 28 days")),
    ("Continuous", ("continuous", "continuously")),
    ("Single dose", ("single dose", "one-time", "once")),
)

# Organ systems and the keywords that place an adverse event in them. A keyword
# matches anywhere inside the lower-cased event name; the first organ with a
# matching keyword wins.
ORGAN_SYSTEM_KEYWORDS = (
    ("Gastrointestinal", (
        "nausea", "vomiting", "diarrhea", "diarrhoea", "constipation",
        "abdominal pain", "stomatitis", "mucositis", "colitis",
        "gastritis", "dyspepsia", "anorexia",
    )),
    ("Blood/Lymphatic", (
        "neutropenia", "thrombocytopenia", "anemia", "anaemia",
        "leukopenia", "lymphopenia", "pancytopenia", "febrile neutropenia",
        "bone marrow", "myelosuppression",
    )),
    ("Hepatobiliary", (
        "hepatotoxicity", "alt increased", "ast increased",
        "bilirubin", "hepatitis", "liver", "jaundice",
        "transaminase", "hepatic",
    )),
    ("Skin/Subcutaneous", (
        "rash", "pruritus", "dermatitis", "alopecia", "dry skin",
        "palmar-plantar", "hand-foot", "erythema", "urticaria",
        "skin toxicity", "photosensitivity",
    )),
    ("Nervous System", (
        "headache", "neuropathy", "peripheral neuropathy", "dizziness",
        "seizure", "tremor", "insomnia", "somnolence", "paresthesia",
        "dysgeusia", "encephalopathy",
    )),
    ("Cardiac", (
        "cardiotoxicity", "qt prolongation", "arrhythmia", "tachycardia",
        "bradycardia", "heart failure", "myocardial", "ejection fraction",
        "cardiac", "hypertension", "hypotension",
    )),
    ("Respiratory", (
        "pneumonitis", "dyspnea", "cough", "pneumonia",
        "interstitial lung", "pulmonary", "respiratory",
    )),
    ("Renal/Urinary", (
        "nephrotoxicity", "creatinine increased", "renal",
        "proteinuria", "acute kidney", "hematuria",
    )),
    ("Musculoskeletal", (
        "arthralgia", "myalgia", "back pain", "bone pain",
        "muscle spasm", "musculoskeletal",
    )),
    ("General/Constitutional", (
        "fatigue", "asthenia", "pyrexia", "fever", "weight loss",
        "weight gain", "edema", "oedema", "pain", "malaise",
    )),
    ("Immune System", (
        "hypersensitivity", "anaphylaxis", "cytokine release",
        "infusion reaction", "immune", "autoimmune",
    )),
    ("Endocrine", (
        "hypothyroidism", "hyperthyroidism", "adrenal insufficiency",
        "hyperglycemia", "hypoglycemia", "diabetes",
    )),
    ("Eye", (
        "blurred vision", "visual", "ocular", "conjunctivitis",
        "retinal", "uveitis",
    )),
)

# Caps on "first N distinct values" lists.
STUDY_CONDITION_CAP = 10
STUDY_INTERVENTION_CAP = 5
STUDY_EVENT_NAME_CAP = 30
STUDY_TOP_EVENT_CAP = 20

# Per-drug list columns: source column, published name, cap.
DRUG_LIST_CAPS = (
    ("adverse_event_names", "adverse_event_names", 30),
    ("nct_id", "nct_ids", 15),
    ("disease_indications", "disease_indications", 15),
    ("trial_phase", "trial_phases", 10),
    ("current_status", "current_statuses", 10),
    ("sex", "sex", 5),
    ("route", "routes", 5),
    ("frequency", "frequencies", 5),
    ("pmid_or_doi", "pmid_or_doi", 5),
    ("study_source", "study_source", 5),
    ("source_type", "source_type", 3),
)

# Number of drugs kept in the published gold table.
TARGET_DRUG_COUNT = 5000

# Enrollment above this is reported as an outlier.
ENROLLMENT_OUTLIER = 1_000_000
