"""Fixed vocabulary of the business: partner sites, games and experiment metrics."""

# Partner sites (tenants) and the games offered on them.
KNOWN_SITES = ("site_a", "site_b", "site_c")
KNOWN_GAMES = ("game_01", "game_02", "game_03", "game_04",
               "game_05", "game_06", "game_07", "game_08")

# Player features an experiment may use as its primary metric or a guardrail.
EXPERIMENT_METRICS = ("sessions_7d", "ggr_usd_7d", "bet_amount_usd_7d",
                      "withdrawal_to_deposit_ratio_7d", "bonus_claims_30d")
