"""Business constants and tunable thresholds of the risk engine.

Everything that changes a result lives here, so a run is reproducible from
one frozen `RiskConfig` value plus its input tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Settlement texts that mean a commercial cancellation, not a default.
# They must match exactly, case and spaces included.
CANCELLATION_TYPES = (
    "5 - Baixa integral por solicitacao do cedente",
    "8 - Baixa integral por solicitacao da instituicao destinataria",
)

# The six registry columns the score and the models use.
MODEL_FEATURES = (
    "payer_liquidity_1m",
    "materiality_trend",
    "quantity_score",
    "materiality_score",
    "late_6_15d_share",
    "avg_delay_days",
)

# Rating cut-offs: the lowest score of each rating, best first.
RATING_CUTS = (("A", 850), ("B", 700), ("C", 500), ("D", 300))

# Industry division (first two digits of the class) to economic sector,
# as inclusive ranges; anything else, and a missing class, is services.
SECTOR_RANGES = (
    ("agriculture", 1, 3),
    ("industry", 5, 33),
    ("construction", 41, 43),
    ("commerce", 45, 47),
    ("transport", 49, 53),
    ("hospitality", 55, 56),
    ("it", 58, 63),
    ("finance", 64, 66),
    ("education", 85, 85),
    ("health", 86, 88),
)
DEFAULT_SECTOR = "services"
SECTORS = tuple(s for s, _, _ in SECTOR_RANGES) + (DEFAULT_SECTOR,)

# Sector-specific default-rate indicator; sectors not listed use the total.
SECTOR_DEFAULT_SERIES = {
    "industry": "default_pj_industry",
    "commerce": "default_pj_commerce",
    "services": "default_pj_services",
    "agriculture": "default_pj_agro",
}
TOTAL_DEFAULT_SERIES = "default_pj_total"
POLICY_RATE_SERIES = "policy_rate"
INFLATION_SERIES = "inflation_12m"

# Macro indicators and the value each falls back to when its series is empty.
INDICATOR_DEFAULTS = (
    ("default_pj_total", 3.6),
    ("default_pj_industry", 2.8),
    ("default_pj_commerce", 3.9),
    ("default_pj_services", 4.1),
    ("default_pj_agro", 1.9),
    ("policy_rate", 10.75),
    ("fx_brl_usd", 5.10),
    ("inflation_12m", 4.62),
    ("credit_granted_pj", 280000.0),
    ("spread_pj", 15.8),
    ("gdp_annual", 2.9),
    ("gdp_quarterly", 0.8),
    ("retail_growth", 1.2),
    ("services_growth", 2.1),
)

# Default 20-month history of the total corporate default rate (percent),
# oldest first; it stands in for any dated series with too few points.
FALLBACK_HISTORY = (
    2.36, 2.37, 2.33, 2.31, 2.03, 2.23, 2.30, 2.25, 2.46, 2.40,
    2.40, 2.51, 2.56, 2.51, 2.56, 2.48, 2.43, 2.60, 2.78, 2.75,
)

# Header names of uploaded slip files and the column each one fills.
UPLOAD_HEADER_MAP = (
    ("id_boleto", "slip_id"),
    ("id_pagador", "payer_id"),
    ("id_beneficiario", "issuer_id"),
    ("dt_emissao", "issue_date"),
    ("dt_vencimento", "due_date"),
    ("dt_pagamento", "paid_date"),
    ("vlr_nominal", "face_value"),
    ("vlr_baixa", "settled_value"),
    ("tipo_baixa", "settlement_type"),
    ("tipo_especie", "doc_type"),
)


# Portuguese column headers of registry and slip CSV exports and the column each
# one fills; a CSV may use these or the engine's own names.
CSV_HEADER_MAP = (
    ("id_cnpj", "payer_id"),
    ("uf", "state"),
    ("cd_cnae_prin", "industry_code"),
    ("sacado_indice_liquidez_1m", "payer_liquidity_1m"),
    ("score_materialidade_evolucao", "materiality_trend"),
    ("score_quantidade_v2", "quantity_score"),
    ("score_materialidade_v2", "materiality_score"),
    ("share_vl_inad_pag_bol_6_a_15d", "late_6_15d_share"),
    ("media_atraso_dias", "avg_delay_days"),
    ("cedente_indice_liquidez_1m", "issuer_liquidity_1m"),
    ("indicador_liquidez_quantitativo_3m", "liquidity_3m"),
    ("cd_cnae_fmt", "industry_class"),
    ("denominacao", "industry_name"),
) + UPLOAD_HEADER_MAP


@dataclass(frozen=True)
class ScoreWeights:
    liquidity: float = 0.40
    materiality: float = 0.25
    quantity: float = 0.15
    delay: float = 0.12
    late_share: float = 0.08


@dataclass(frozen=True)
class ModelConfig:
    """Sizes of the three model families; seed fixes every random choice."""

    test_share: float = 0.2
    n_folds: int = 5
    seed: int = 42
    logistic_max_iter: int = 1000
    forest_trees: int = 100
    forest_max_depth: int = 20
    boosted_rounds: int = 200
    boosted_depth: int = 4
    boosted_rate: float = 0.05
    # number of fits that run at once; each is an independent Spark job chain
    parallelism: int = 8
    # training rows per partition of the model input
    rows_per_partition: int = 100_000


@dataclass(frozen=True)
class RiskConfig:
    dup_share_threshold: float = 0.05
    issuer_threshold: int = 10
    delay_quantile: float = 0.99
    min_payers: int = 10
    ranking_size: int = 300
    weights: ScoreWeights = field(default_factory=ScoreWeights)
    models: ModelConfig = field(default_factory=ModelConfig)
    # verdict rule: (verdict, min mean score, min A/B percent, max fraud percent)
    verdict_rules: tuple = (("recommended", 700.0, 50.0, 1.0), ("caution", 500.0, 30.0, 3.0))
    new_payer_value_share: float = 0.2
    divergence_warning_pct: float = 5.0
    macro_points: int = 20
    macro_min_points: int = 8
    macro_default_quartiles: tuple = (45.0, 65.0)
    fallback_min_points: int = 5


DEFAULT_CONFIG = RiskConfig()
