"""Search-term taxonomies that map a repository's search term to a category.

A repository keeps the one search term that found it, and the term decides its
category.  Matching is exact and case-sensitive, with no trimming, so ``LLM`` or
`` rag`` fall through to the default category.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten-category taxonomy used by the growth metrics and every mart:
# category name, then the search terms that belong to it, in list order.
FULL_TAXONOMY: dict[str, tuple[str, ...]] = {
    "LLMs": (
        "llm", "large-language-model", "gpt-5", "claude-opus", "gemini-pro", "grok-xai",
        "kimi-k2", "kimi-k2.5", "deepseek-v3", "qwen3", "llama-4", "glm-4",
        "mistral-lechat", "open-source-llm", "openai-api",
    ),
    "Agents & RAG": (
        "langchain", "langgraph", "llamaindex", "autogen", "crewai", "openclaw", "agentic-ai",
    ),
    "Machine Learning": (
        "machine-learning", "deep-learning", "neural-network", "fine-tuning", "lora-peft",
    ),
    "NLP": ("nlp", "natural-language-processing", "transformers"),
    "Vision & Multimodal": ("computer-vision", "multimodal-ai"),
    "Deep Learning Frameworks": ("pytorch", "tensorflow", "keras", "jax"),
    "Infrastructure & Tools": ("vector-database", "rag", "mlops"),
    "AI Platforms & Hubs": ("huggingface",),
    "Local LLM Deployment": ("ollama",),
    "General AI": ("artificial-intelligence", "ai"),
}
FULL_DEFAULT = "Other"

# The older five-category taxonomy, kept as an opt-in alternative.
COARSE_TAXONOMY: dict[str, tuple[str, ...]] = {
    "LLMs & Agents": ("llm", "large-language-model", "langchain", "openai"),
    "Machine Learning": ("machine-learning", "deep-learning", "neural-network"),
    "NLP": ("nlp", "natural-language-processing", "transformers"),
    "Computer Vision": ("computer-vision",),
    "Frameworks": ("pytorch", "tensorflow"),
}
COARSE_DEFAULT = "Other AI"


def category_of(term: Column, taxonomy: dict[str, tuple[str, ...]], default: str) -> Column:
    """A CASE expression mapping ``term`` to its category; NULL and unknown terms get ``default``."""
    expr = None
    for category, terms in taxonomy.items():
        cond = term.isin(list(terms))
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
