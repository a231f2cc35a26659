"""Expected-result SQL (DuckDB dialect) for the staging and growth-metric operators.

Each constant states, as one independent query over the landed tables
(registered as views under their table names), what the matching operator
returns.  The tests run both and compare.  The run date is the date of the
newest raw extraction, which is the jobs' run date in tables landed up to that day.
"""

# The run clock: the date of the newest raw extraction.
CLOCK_SQL = "SELECT CAST(max(extracted_at) AS DATE) AS as_of FROM repositories"


def exact_round(num: str, den: str, places: int) -> str:
    """SQL for num / den rounded half away from zero, in integer arithmetic; NULL at den = 0."""
    scale = 10 ** places
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"sign({num}) * sign({den}) * ((2 * abs({num}) * {scale} + abs({den})) // (2 * abs({den}))) "
        f"/ {float(scale)} END)"
    )


# The ten-category taxonomy as a CASE over search_query (exact, case-sensitive match).
CATEGORY_CASE = """
CASE WHEN search_query IN ('llm', 'large-language-model', 'gpt-5', 'claude-opus', 'gemini-pro', 'grok-xai',
                           'kimi-k2', 'kimi-k2.5', 'deepseek-v3', 'qwen3', 'llama-4', 'glm-4',
                           'mistral-lechat', 'open-source-llm', 'openai-api') THEN 'LLMs'
     WHEN search_query IN ('langchain', 'langgraph', 'llamaindex', 'autogen', 'crewai', 'openclaw',
                           'agentic-ai') THEN 'Agents & RAG'
     WHEN search_query IN ('machine-learning', 'deep-learning', 'neural-network', 'fine-tuning',
                           'lora-peft') THEN 'Machine Learning'
     WHEN search_query IN ('nlp', 'natural-language-processing', 'transformers') THEN 'NLP'
     WHEN search_query IN ('computer-vision', 'multimodal-ai') THEN 'Vision & Multimodal'
     WHEN search_query IN ('pytorch', 'tensorflow', 'keras', 'jax') THEN 'Deep Learning Frameworks'
     WHEN search_query IN ('vector-database', 'rag', 'mlops') THEN 'Infrastructure & Tools'
     WHEN search_query IN ('huggingface') THEN 'AI Platforms & Hubs'
     WHEN search_query IN ('ollama') THEN 'Local LLM Deployment'
     WHEN search_query IN ('artificial-intelligence', 'ai') THEN 'General AI'
     ELSE 'Other' END
"""

STAGE_REPOSITORIES_SQL = f"""
WITH clock AS ({CLOCK_SQL})
SELECT id AS repo_id, full_name, name AS repo_name, owner__login AS owner, owner__type AS owner_type,
       description, html_url, homepage, stargazers_count AS stars_count, watchers_count, forks_count,
       open_issues_count, language AS primary_language, private AS is_private, fork AS is_fork,
       archived AS is_archived, disabled AS is_disabled, size AS repo_size_kb,
       license__name AS license_name, license__spdx_id AS license_spdx_id, created_at, updated_at,
       pushed_at, search_query, load_id, extracted_at,
       CAST(clock.as_of - CAST(created_at AS DATE) AS BIGINT) AS repo_age_days,
       CASE WHEN clock.as_of - CAST(created_at AS DATE) = 0 THEN NULL
            ELSE stargazers_count / (clock.as_of - CAST(created_at AS DATE)) END AS stars_per_day
FROM repositories, clock
"""

GROWTH_METRICS_SQL = f"""
WITH clock AS ({CLOCK_SQL}),
staged AS ({STAGE_REPOSITORIES_SQL})
SELECT repo_id, full_name, repo_name, owner, owner_type, description, html_url, primary_language,
       license_name, stars_count, stars_per_day,
       CASE WHEN stars_count >= 10000 THEN '⭐⭐⭐⭐⭐ Mega'
            WHEN stars_count >= 5000 THEN '⭐⭐⭐⭐ Very Popular'
            WHEN stars_count >= 1000 THEN '⭐⭐⭐ Popular'
            WHEN stars_count >= 500 THEN '⭐⭐ Growing'
            ELSE '⭐ New' END AS popularity_tier,
       forks_count, open_issues_count,
       {exact_round("stars_count", "forks_count", 2)} AS star_to_fork_ratio,
       repo_age_days,
       CAST(clock.as_of - CAST(pushed_at AS DATE) AS BIGINT) AS days_since_last_push,
       CASE WHEN clock.as_of - CAST(pushed_at AS DATE) <= 7 THEN 'Very Active'
            WHEN clock.as_of - CAST(pushed_at AS DATE) <= 30 THEN 'Active'
            WHEN clock.as_of - CAST(pushed_at AS DATE) <= 90 THEN 'Moderate'
            ELSE 'Stale' END AS activity_status,
       is_fork, is_archived, search_query,
       {CATEGORY_CASE} AS ai_category,
       created_at, updated_at, pushed_at, extracted_at
FROM staged, clock
WHERE is_fork = false AND is_archived = false
"""

CATEGORIZE_COARSE_SQL = """
SELECT id AS repo_id, search_query,
       CASE WHEN search_query IN ('llm', 'large-language-model', 'langchain', 'openai') THEN 'LLMs & Agents'
            WHEN search_query IN ('machine-learning', 'deep-learning', 'neural-network') THEN 'Machine Learning'
            WHEN search_query IN ('nlp', 'natural-language-processing', 'transformers') THEN 'NLP'
            WHEN search_query IN ('computer-vision') THEN 'Computer Vision'
            WHEN search_query IN ('pytorch', 'tensorflow') THEN 'Frameworks'
            ELSE 'Other AI' END AS coarse_category
FROM repositories
"""

STAR_TO_FORK_RATIO_SQL = f"""
SELECT id AS repo_id, stargazers_count AS stars_count, forks_count,
       {exact_round("stargazers_count", "forks_count", 2)} AS star_to_fork_ratio
FROM repositories
"""

CATEGORIZE_SQL = f"""
SELECT id AS repo_id, search_query, {CATEGORY_CASE} AS ai_category FROM repositories
"""
