"""Fixed vocabularies and default parameters of the pipeline."""

# The 42 English stop words that never become keyword tags.
STOP_WORDS = (
    "a an and are as at be but by can could did do does for from had has have he i in "
    "is it may not of on or she should that the they this to was we will with would you"
).split()

# Default topic lexicon: signal name -> keywords, in the configured order.
DEFAULT_LEXICON = {
    "tech_interest": "golang python rust kubernetes docker api database backend frontend cloud".split(),
    "finance_interest": "stock crypto bitcoin investment trading market fund etf portfolio yield".split(),
    "ai_interest": "llm gpt ai machine learning neural model inference training transformer".split(),
    "high_influence": "show ask launch release announce new open source build create".split(),
}

# Profile signals computed from the profile itself; a lexicon topic of the same name
# is replaced by them.
DERIVED_SIGNALS = ("influence_score", "activity_consistency", "recency")

# The seven signal columns of the flat signal view and the profile export.
EXPORT_SIGNALS = (
    "tech_interest",
    "finance_interest",
    "ai_interest",
    "high_influence",
    "influence_score",
    "activity_consistency",
    "recency",
)

HN_SOURCE = "hackernews"
REDDIT_SOURCE = "reddit"
DELETED_AUTHOR = "[deleted]"

HN_TOP_LIMIT = 50          # ranked Hacker News ids resolved per round
LISTING_LIMIT = 25         # children kept per Reddit listing
TAGS_PER_POST = 10         # keyword tags per post
KEYWORDS_PER_PROFILE = 15  # distinct keywords kept per profile
MIN_TERM_BYTES = 3         # shortest kept term, in UTF-8 bytes

INFLUENCE_SCALE = 1000.0   # mean engagement that saturates influence
VIRALITY_SCALE = 5000.0    # engagement that saturates virality
RECENCY_DAYS = 30.0        # days until recency reaches 0
FRESHNESS_HOURS = 24.0     # time constant of the freshness decay
VIRALITY_CONFIDENCE = 0.8
FRESHNESS_CONFIDENCE = 0.95
VIRALITY_DESCRIPTION = "Engagement-weighted virality estimate"
FRESHNESS_DESCRIPTION = "Exponential decay freshness (24h half-life)"

MESSAGE_TOPIC = "posts.enriched"
