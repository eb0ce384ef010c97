"""Schemas and key columns of the corpus tables."""

from loadcast.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    ("doc_id",),
)
EMBEDDINGS = Table(
    "embeddings", "vec_id bigint, embedding array<double>, label bigint", ("vec_id",)
)
PAGES = Table("pages", "page_id bigint, url string, html string", ("page_id",))
LABELS = Table("labels", "doc_id bigint, quality bigint, toxic bigint", ("doc_id",))
