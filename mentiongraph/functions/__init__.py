"""Column-level functions: mention grammars, name qualification, predicates."""

from mentiongraph.functions.mentions import (
    POST_MENTION,
    WIKI_MENTION,
    WIKI_MENTION_LOOKAROUND,
    fold_case,
    has_invalid_tail,
    normalize_target,
    post_mentions,
    qualify_name,
    wiki_targets,
)
from mentiongraph.functions.predicates import (
    is_graph_node,
    is_missing,
    is_self_ref,
    is_valid,
)

__all__ = [
    "POST_MENTION",
    "WIKI_MENTION",
    "WIKI_MENTION_LOOKAROUND",
    "fold_case",
    "has_invalid_tail",
    "is_graph_node",
    "is_missing",
    "is_self_ref",
    "is_valid",
    "normalize_target",
    "post_mentions",
    "qualify_name",
    "wiki_targets",
]
