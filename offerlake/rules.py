"""Business rules and their defaults. Rules are embedded as query plan literals, so they add no per-row overhead."""

from dataclasses import dataclass
from typing import NamedTuple


class ContractClass(NamedTuple):
    """A normalized contract type and the keywords that identify it in a raw label."""

    name: str
    keywords: tuple[str, ...]


@dataclass(frozen=True)
class ContractRules:
    """Rules for normalizing contract labels.

    Classes are matched in order, so 'unbefristet' maps to CDI even though it contains 'befristet'.
    An unmatched label is uppercased if shorter than ``keep_under``; otherwise it maps to ``default``.
    """

    classes: tuple[ContractClass, ...]
    default: str | None = None
    keep_under: int = 0


OTHER_CONTRACT = "AUTRE"

# Contract keywords for France Travail (French), Arbeitnow (German) and the silver layer (all boards).
FRANCE_TRAVAIL_CONTRACTS = ContractRules(
    classes=(
        ContractClass("CDI", ("cdi", "durée indéterminée")),
        ContractClass(
            "CDD", ("cdd", "durée déterminée", "alternance", "apprentissage")
        ),
        ContractClass("STAGE", ("stage", "internship")),
        ContractClass("FREELANCE", ("freelance", "indépendant", "contractor")),
        ContractClass("INTERIM", ("intérim", "temporary", "mission")),
    ),
    default=OTHER_CONTRACT,
    keep_under=20,
)
ARBEITNOW_CONTRACTS = ContractRules(
    classes=(
        ContractClass("CDI", ("cdi", "permanent", "unbefristet")),
        ContractClass("CDD", ("cdd", "temporary", "befristet", "alternance")),
        ContractClass("STAGE", ("stage", "internship", "praktikum")),
        ContractClass("FREELANCE", ("freelance", "freiberufler", "contractor")),
        ContractClass("INTERIM", ("interim", "zeitarbeit", "mission")),
    ),
    default=OTHER_CONTRACT,
    keep_under=30,
)
SILVER_CONTRACTS = ContractRules(
    classes=(
        ContractClass("CDI", ("cdi", "durée indéterminée", "permanent", "unbefristet")),
        ContractClass(
            "CDD",
            (
                "cdd",
                "durée déterminée",
                "alternance",
                "apprentissage",
                "temporary",
                "befristet",
            ),
        ),
        ContractClass("STAGE", ("stage", "internship", "praktikum")),
        ContractClass(
            "FREELANCE", ("freelance", "indépendant", "contractor", "freiberufler")
        ),
        ContractClass("INTERIM", ("intérim", "interim", "zeitarbeit", "mission")),
        ContractClass("REMOTE", ("remote",)),
    )
)


@dataclass(frozen=True)
class SalaryRules:
    """Regex patterns for lowercased salary text; ``None`` disables a pattern. Range patterns capture two amounts."""

    range_k: str | None = (
        r"(\d+(?:[.,]\d+)?)\s*k€?(?:\s*(?:-|–|à|to)\s*(\d+(?:[.,]\d+)?)\s*k)?"
    )
    range_euro: str | None = (
        r"(\d{5,6})(?:\.\d+)?(?:\s*(?:€|euros?|eur)?\s*(?:-|–|à|to)\s*(\d{5,6}))?"
    )
    monthly_euro: str | None = r"(\d+(?:[.,]\d+)?)\s*(?:€|euros?)\s*(?:/|par)\s*mois"
    monthly_words: tuple[str, ...] = ("mois", "mensuel", "monthly", "per month", "pm")


@dataclass(frozen=True)
class LocationRules:
    """Rules for normalizing locations. ``city_aliases`` maps a substring to its canonical city name."""

    postal_code_regex: str = r"^\d{5}$"
    remove_countries: tuple[str, ...] = ("France", "Germany", "Switzerland")
    city_aliases: tuple[tuple[str, str], ...] = (
        ("paris", "Paris"),
        ("lyon", "Lyon"),
        ("marseille", "Marseille"),
    )


@dataclass(frozen=True)
class QualityRules:
    """Data quality checks that a bronze record must pass to be promoted to silver."""

    required_fields: tuple[str, ...] = ("titre", "ville", "url", "description")
    min_description_length: int = 50
    min_title_length: int = 10
    max_title_length: int = 200


@dataclass(frozen=True)
class ScreeningRules:
    """Filters that a posting must pass to be ingested."""

    description_min_length: int = 50
    negative_keywords: tuple[str, ...] = (
        "stage non rémunéré",
        "arnaque",
        "spam",
        "formation payante",
    )
    required_tech_keywords: tuple[str, ...] = (
        "python",
        "sql",
        "data",
        "cloud",
        "dev",
        "engineer",
        "analyste",
    )


class ExpectedVolume(NamedTuple):
    """A board's minimum offer count per run and maximum allowed percentage drop.

    A run halts when all ``critical`` boards return no offers.
    """

    board: str
    minimum: int = 0
    drop_limit: int = 50
    critical: bool = False


EXPECTED_VOLUMES = (
    ExpectedVolume("adzuna", 50, 30, critical=True),
    ExpectedVolume("france_travail", 200, 20, critical=True),
    ExpectedVolume("arbeitnow", 100, 30),
    ExpectedVolume("findwork", 100, 30),
    ExpectedVolume("themuse", 50, 30),
    ExpectedVolume("linkedin", 0, 100),
    ExpectedVolume("jsearch", 20, 50),
    ExpectedVolume("remotive", 10, 50),
    ExpectedVolume("jobicy", 5, 50),
)


@dataclass(frozen=True)
class SimilarityRules:
    """Cutoffs for threshold-based recommendations and score weights for hybrid recommendations."""

    min_cosine: float = 0.40
    max_results: int = 10
    vector_weight: float = 0.7
    keyword_weight: float = 0.3


@dataclass(frozen=True)
class ExplanationRules:
    """Templates and limits for the explanations shown with a recommendation."""

    semantic_threshold: float = 0.55
    max_reasons: int = 3
    skill_template: str = "Compétences communes : {skills}"
    semantic_template: str = "Forte similarité sémantique"
    fallback_template: str = "Correspondance globale au profil"


@dataclass(frozen=True)
class ClusteringRules:
    """Clustering hyperparameters.

    ``min_samples`` excludes the offer itself. ``radius`` and ``families`` configure the two flat clustering methods.
    """

    min_cluster_size: int = 5
    min_samples: int = 3
    metric: str = "euclidean"
    cluster_selection_method: str = "eom"
    radius: float = 0.4
    families: int = 12

    def __post_init__(self) -> None:
        if self.metric not in ("euclidean", "cosine"):
            raise ValueError(f"metric must be euclidean or cosine, not {self.metric!r}")
        if self.cluster_selection_method not in ("eom", "leaf"):
            raise ValueError(
                f"selection must be eom or leaf, not {self.cluster_selection_method!r}"
            )
        if self.min_cluster_size < 2 or self.min_samples < 1:
            raise ValueError(
                "min_cluster_size must be at least 2 and min_samples at least 1"
            )


class SkillTerm(NamedTuple):
    """A configured skill term, with its list and optional group within that list."""

    term_list: str
    term_group: str | None
    term: str


@dataclass(frozen=True)
class Rules:
    """All configurable business rules.

    ``skills``, if set, overrides the hard and soft skills in ``skill_terms``. Experience is calculated up
    to ``current_year``, which is configured instead of read from the system clock to keep reruns deterministic.
    """

    contracts: ContractRules = SILVER_CONTRACTS
    salary: SalaryRules = SalaryRules()
    location: LocationRules = LocationRules()
    quality: QualityRules = QualityRules()
    screening: ScreeningRules = ScreeningRules()
    volumes: tuple[ExpectedVolume, ...] = EXPECTED_VOLUMES
    similarity: SimilarityRules = SimilarityRules()
    explanation: ExplanationRules = ExplanationRules()
    clustering: ClusteringRules = ClusteringRules()
    skills: tuple[SkillTerm, ...] | None = None
    current_year: int = 2026


DEFAULT_RULES = Rules()
