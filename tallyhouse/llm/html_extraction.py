"""Extract the main text of web pages by inferring each host's template.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003):

1. Tokens with the same occurrence count on each page of a host form an equivalence class.
2. A frequent class is valid if its tokens are consistently ordered and nest with other classes.
3. The nested valid classes form the template. The remaining content fills its slots.
4. The innermost template element containing most of the slot text is the anchor. The article is
   all slots in the smallest element enclosing the anchor, its sibling sections and its headline.

Occurrence vectors are compared by an order-independent hash, so a host's pages are never collected
in one task. Every class includes markup, so a page's layout (its set of elements) determines which
classes occur on it. Each page is joined only to those classes, however many layouts its host has.
If the host's other layouts leave a layout with an invalid class or no main element, its template is
inferred again from its own pages. Elements marked as menus, ads or comments are never extracted.
An explicit ``article`` or ``main`` is kept in full, except for template text directly inside
containers. If a host has too few pages for a template, or a page does not match it, step 4 is
applied to that page alone.

Null or empty ``html`` produces empty text. Pages with no host in their ``url`` have no template.
Pages with identical text count once during inference, but each gets an output row. Null ``page_id``
values are passed through, empty input produces no rows, and other columns are never read.
"""

from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import map_rows
from tallyhouse.llm.corpus import stored
from tallyhouse.llm.html_tokens import (
    ARTICLE,
    CONTAINER,
    END,
    TEXT,
    TokenizedPage,
    tokenize_html,
)
from tallyhouse.operators.skew import HotKeys

_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
_OUTLINE_SCHEMA = (
    "host string, page bigint, layout bigint, keys array<bigint>, kinds array<tinyint>, "
    "weights array<int>, counts array<int>"
)
_PLACEMENT_SCHEMA = (
    "host string, class_id bigint, token bigint, kind tinyint, rank int, parent bigint, "
    "is_valid boolean, repeats boolean, weight bigint, page_weight bigint"
)


@dataclass(frozen=True)
class TemplateInferenceConfig:
    """Thresholds for inferring a template and selecting its main element.

    Attributes:
        min_pages: Minimum number of distinct pages a class must occur on.
        main_share: Fraction of slot text the main element must contain. Must be above 0.5.
    """

    min_pages: int = 3
    main_share: float = 0.6


@dataclass
class _Span:
    """An element's range of token positions, from its start tag to its end tag."""

    start: int
    end: int = 0
    weight: int = 0


def extract_main_text(
    pages: DataFrame, config: TemplateInferenceConfig = TemplateInferenceConfig()
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``, with one block per line."""
    variants = _build_page_variants(pages)
    hot_layouts = HotKeys(variants, "layout", weight="copies")
    templates = _build_layout_templates(variants, hot_layouts, config)
    unresolved = stored(_find_unresolved_variants(variants, hot_layouts, templates))
    if not unresolved.isEmpty():
        fallback = _build_layout_templates(unresolved, hot_layouts, config)
        templates = stored(
            templates.unionByName(fallback)
            .groupBy("layout")
            .agg(*_template_aggregates())
        )

    def with_layout(page_id, url, html, host) -> list[tuple]:
        return [(page_id, url, html, _hash_layout(host, tokenize_html(html)))]

    schema = "page_id bigint, url string, html string, layout bigint"
    rows = map_rows(_with_host(pages), with_layout, schema)
    # Pages without a layout match nothing; spread their null join keys to avoid skew.
    rows = rows.withColumn("layout", F.coalesce("layout", F.xxhash64("page_id", "url")))
    joined = hot_layouts.join(rows, templates, "left")

    def extract(page_id, url, html, fixed_keys, main_keys) -> list[tuple]:
        return [
            (
                page_id,
                url,
                extract_article_text(
                    html, fixed_keys or (), main_keys or (), config.main_share
                ),
            )
        ]

    inputs = joined.select("page_id", "url", "html", "fixed", "main")
    return map_rows(inputs, extract, "page_id bigint, url string, text string")


def infer_templates(
    pages: DataFrame, config: TemplateInferenceConfig = TemplateInferenceConfig()
) -> DataFrame:
    """Infer each host's template, returning one row per ``host`` and ``token``.

    Each row has the token's ``kind``, ``class_id`` and ``rank`` within that class. ``parents``
    lists the tokens of other classes after which the class is nested, and ``is_main`` flags
    elements that contain most of the slot text on their pages.
    """
    variants = _build_page_variants(pages)
    return _infer_template_tokens(variants, HotKeys(variants, "layout"), config)


def _build_layout_templates(
    variants: DataFrame, hot_layouts: HotKeys, config: TemplateInferenceConfig
) -> DataFrame:
    """Build each layout's template: ``fixed`` text keys, ``main`` elements and ``n_elements``."""
    classes = (
        _infer_template_tokens(variants, hot_layouts, config)
        .groupBy("host", "class_id")
        .agg(
            F.collect_list(F.when(F.col("kind") == TEXT, F.col("token"))).alias(
                "fixed"
            ),
            F.collect_list(F.when(F.col("is_main"), F.col("token"))).alias("main"),
            F.count_if(F.col("kind") == END).alias("n_elements"),
        )
    )
    return _aggregate_by_layout(
        variants,
        classes,
        *_template_aggregates(),
        F.sum("n_elements").alias("n_elements"),
    )


def _template_aggregates() -> list[Column]:
    return [F.flatten(F.collect_list(name)).alias(name) for name in ("fixed", "main")]


def _find_unresolved_variants(
    variants: DataFrame, hot_layouts: HotKeys, templates: DataFrame
) -> DataFrame:
    """Return variants with an incomplete template, treating each layout as a separate host."""
    # The root element always counts as a main element.
    with_main = templates.filter(F.size("main") > 1).select("layout", "n_elements")
    return (
        hot_layouts.join(variants, with_main, "left")
        .filter(F.zeroifnull("n_elements") < F.size(_end_tags()))
        .withColumn("host", F.col("layout").cast("string"))
        .drop("n_elements")
    )


def _infer_template_tokens(
    variants: DataFrame, hot_layouts: HotKeys, config: TemplateInferenceConfig
) -> DataFrame:
    outline = F.struct("keys", "kinds", "weights", "counts", "layout")
    outlines = stored(
        variants.groupBy("host", "page")
        .agg(F.min(outline).alias("outline"))
        .select("host", "page", "outline.*")
    )
    ranked_classes = F.sort_array(
        F.collect_list(F.struct("support", F.size("tokens"), "tokens")), asc=False
    )
    candidates = _aggregate_by_layout(
        variants,
        _find_equivalence_classes(outlines, config),
        ranked_classes["tokens"].alias("classes"),
    )
    joined = hot_layouts.join(outlines, candidates)
    inputs = joined.select("host", "keys", "kinds", "weights", "classes")

    exceeds_main_share = F.sum("weight") > config.main_share * F.sum("page_weight")
    tokens = (
        map_rows(inputs, _locate_class_tokens, _PLACEMENT_SCHEMA)
        .groupBy("host", "class_id", "token", "kind", "rank", "parent")
        .agg(
            F.every("is_valid").alias("is_valid"),
            (exceeds_main_share & ~F.some("repeats")).alias("holds_most"),
        )
    )
    is_main = F.col("holds_most") & (F.col("kind") >= CONTAINER)
    has_consistent_order = (
        F.size(F.collect_set(F.struct("token", "rank"))) == F.max("rank") + 1
    )
    classes = tokens.groupBy("host", "class_id").agg(
        F.every("is_valid").alias("is_valid"),
        has_consistent_order.alias("has_one_order"),
        F.sort_array(F.collect_set("parent")).alias("parents"),
        F.collect_set(F.when(is_main, F.col("token"))).alias("main"),
        F.collect_set(F.struct("token", "kind", "rank")).alias("tokens"),
    )
    valid_classes = classes.filter(F.col("is_valid") & F.col("has_one_order"))
    exploded = valid_classes.select(
        "host", "class_id", "parents", "main", F.inline("tokens")
    )
    return exploded.withColumn(
        "is_main", F.array_contains("main", F.col("token"))
    ).drop("main")


def extract_article_text(
    html: str,
    fixed_keys: Collection[int],
    main_keys: Collection[int],
    main_share: float,
) -> str:
    """Extract a page's article text, given its template's fixed text and main element keys."""
    page, fixed_keys = tokenize_html(html), set(fixed_keys)
    spans, parents = _build_element_spans(
        page.keys, page.kinds, page.weights, fixed_keys
    )
    containers = [
        span for span in spans if page.kinds[span.start] >= CONTAINER and span.weight
    ]
    template_matches = [
        span for span in containers[1:] if page.keys[span.start] in main_keys
    ]
    weight_matches = [
        span for span in containers if span.weight > main_share * spans[0].weight
    ]
    anchor = (template_matches or weight_matches or spans[:1])[-1]
    articles = _find_declared_articles(page, spans, anchor)
    regions = articles or [_infer_article_span(page, spans, anchor, fixed_keys)]
    positions = {pos for span in regions for pos in range(span.start, span.end)}

    def is_article_text(pos: int) -> bool:
        if page.keys[pos] in fixed_keys:
            return (
                bool(articles)
                and pos in positions
                and page.kinds[parents[pos]] != CONTAINER
            )
        return pos == page.headline or pos in positions

    return "\n".join(text for pos, text in page.blocks.items() if is_article_text(pos))


def _infer_article_span(
    page: TokenizedPage, spans: list[_Span], anchor: _Span, fixed_keys: set[int]
) -> _Span:
    """Find the smallest element enclosing the anchor, its sibling sections and its headline.

    If no headline marks the start of the article, text adjacent to the anchor is included.
    """
    slots = [pos for pos in page.blocks if page.keys[pos] not in fixed_keys]
    text_slots = [pos for pos in slots if page.weights[pos] or pos == page.headline]
    text_start = next((pos for pos in text_slots if pos > anchor.start), anchor.start)
    headings = [
        pos
        for pos in text_slots
        if pos in page.headings and (pos <= text_start or pos == page.headline)
    ]
    headline = min(headings, key=page.headings.get, default=None)
    counts = Counter(page.keys[span.start] for span in spans if span.weight)

    region = anchor
    for ancestor in reversed(
        [span for span in spans if span.start < anchor.start < span.end]
    ):
        if headline is None:
            has_start = region.weight > anchor.weight
        else:
            has_start = region.start < headline < region.end
        if ancestor.weight == region.weight and (has_start or headline is None):
            # A wrapper element adds no text, but may itself be one of several sections.
            if ancestor.start in page.sections or counts[page.keys[ancestor.start]] > 1:
                region = ancestor
        elif (
            not has_start
            or region.start in page.sections
            or counts[page.keys[region.start]] > 1
        ):
            region = ancestor
        else:
            break
    if region is not spans[0] or not text_slots:
        return region
    # When the region is the whole page, skip leading link-only containers as navigation.
    container_ends = (span.end for span in spans if page.kinds[span.start] == CONTAINER)
    return _Span(
        max((end for end in container_ends if end < text_slots[0]), default=0),
        region.end,
    )


def _find_declared_articles(
    page: TokenizedPage, spans: list[_Span], region: _Span
) -> list[_Span]:
    """Find the innermost explicit article enclosing the region or the headline.

    Falls back to the articles inside the region if they total at least a quarter of its weight.
    """
    articles = [span for span in spans if page.kinds[span.start] == ARTICLE]
    for anchor in (region.start, page.headline or 0):
        if enclosing := [span for span in articles if span.start <= anchor < span.end]:
            return enclosing[-1:]
    nested = [span for span in articles if region.start < span.start < region.end]
    return nested if 4 * sum(span.weight for span in nested) >= region.weight else []


def _with_host(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    return pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        url.alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
        F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST, 1)).alias("host"),
    )


def _build_page_variants(pages: DataFrame) -> DataFrame:
    """Build one outline per distinct text and layout, with its page count in ``copies``."""
    pages_with_host = (
        _with_host(pages).filter(F.col("host") != "").select("host", "html")
    )
    outline = F.struct("keys", "kinds", "weights", "counts")
    return stored(
        map_rows(pages_with_host, _build_outline, _OUTLINE_SCHEMA)
        .groupBy("host", "page", "layout")
        .agg(F.min(outline).alias("outline"), F.count("*").alias("copies"))
        .select("host", "page", "layout", "copies", "outline.*")
    )


def _hash_layout(host: str, page: TokenizedPage) -> int | None:
    """Hash a page's host and distinct end tags. Return None if it has no host or no text."""
    end_tags = sorted({key for key, kind in zip(page.keys, page.kinds) if kind == END})
    return (
        xxh64_intdigest(f"{host} {end_tags}".encode()) >> 1
        if host and page.blocks
        else None
    )


def _end_tags() -> Column:
    """Return the distinct end tag keys.

    Only end tags have negative keys, so a class id (its smallest token) is always an end tag.
    """
    return F.array_distinct(F.filter("keys", lambda key: key < 0))


def _aggregate_by_layout(
    variants: DataFrame, classes: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate the classes that occur in each layout."""
    join_key = F.struct("host", "class_id").alias("element")
    elements = stored(
        variants.groupBy("host", "layout")
        .agg(F.first(_end_tags()).alias("ends"))
        .withColumn("class_id", F.explode("ends"))
        .select("layout", join_key)
    )
    classes_by_element = stored(classes.select(join_key, "*").drop("host", "class_id"))
    joined = HotKeys(elements, "element").join(elements, classes_by_element)
    return stored(joined.groupBy("layout").agg(*aggregates))


def _build_outline(host: str, html: str) -> Iterator[tuple]:
    """Yield a page's token structure without its text.

    Each token's total count is stored at its first position, with 0 at later positions.
    """
    page = tokenize_html(html)
    if page.blocks:
        text_hash = xxh64_intdigest("\n".join(page.blocks.values()).encode()) >> 1
        totals = Counter(page.keys)
        counts = [totals.pop(key, 0) for key in page.keys]
        yield host, text_hash, _hash_layout(
            host, page
        ), page.keys, page.kinds, page.weights, counts


def _find_equivalence_classes(
    outlines: DataFrame, config: TemplateInferenceConfig
) -> DataFrame:
    """Return the frequent classes that include markup, with their ``support`` and ``tokens``."""
    occurrences = outlines.select(
        "host", "page", F.inline(F.arrays_zip("keys", "kinds", "counts"))
    )
    tokens = (
        occurrences.filter(F.col("counts") > 0)
        .groupBy("host", F.col("keys").alias("token"))
        .agg(
            F.count("*").alias("support"),
            F.bit_xor(F.xxhash64("page", "counts")).alias("vector"),
            F.max("kinds").alias("kind"),
        )
        .filter(F.col("support") >= config.min_pages)
    )
    return (
        tokens.groupBy("host", "vector", "support")
        .agg(
            F.sort_array(F.collect_list("token")).alias("tokens"),
            F.max("kind").alias("kind"),
        )
        .filter(F.col("kind") != TEXT)
        .select("host", F.col("tokens")[0].alias("class_id"), "support", "tokens")
    )


def _locate_class_tokens(
    host: str,
    keys: list[int],
    kinds: list[int],
    weights: list[int],
    classes: list[list[int]],
) -> Iterator[tuple]:
    """Locate each class's tokens on a page and validate their ordering and nesting."""
    class_by_key = {
        token: class_idx for class_idx, tokens in enumerate(classes) for token in tokens
    }
    sequence = [(class_by_key[key], key) for key in keys if key in class_by_key]

    ranks = {}
    counts = [0] * len(classes)
    invalid = set()
    for class_idx, key in sequence:
        if ranks.setdefault(key, counts[class_idx]) != counts[class_idx] % len(
            classes[class_idx]
        ):
            invalid.add(class_idx)
        counts[class_idx] += 1

    # Maps each open class to its most recent token, outermost class first.
    open_classes: dict[int, int] = {}
    parents: dict[int, int | None] = {}
    for class_idx, key in sequence:
        while (
            ranks[key]
            and class_idx not in invalid
            and (inner_idx := next(reversed(open_classes))) != class_idx
        ):
            # Two classes overlap without nesting, so discard the one with lower support.
            invalid.add(max(inner_idx, class_idx))
            del open_classes[max(inner_idx, class_idx)]
        if class_idx not in invalid:
            parents.setdefault(class_idx, next(reversed(open_classes.values()), None))
            open_classes[class_idx] = key
            if ranks[key] == len(classes[class_idx]) - 1:
                del open_classes[class_idx]

    spans, _ = _build_element_spans(keys, kinds, weights, class_by_key)
    weight_by_key = {keys[span.start]: span.weight for span in spans}
    kind_by_key = dict(zip(keys, kinds))
    for key, rank in ranks.items():
        class_idx = class_by_key[key]
        is_valid = class_idx not in invalid
        repeats = counts[class_idx] > len(classes[class_idx])
        placement = (rank, parents[class_idx]) if is_valid else (0, None)
        sizes = weight_by_key.get(key, 0), spans[0].weight
        yield host, classes[class_idx][0], key, kind_by_key[
            key
        ], *placement, is_valid, repeats, *sizes


def _build_element_spans(
    keys: Sequence[int],
    kinds: Sequence[int],
    weights: Sequence[int],
    fixed_keys: Collection[int],
) -> tuple[list[_Span], dict[int, int]]:
    """Return element spans weighted by slot text, and each text token's parent start position."""
    spans, stack, parents = [], [], {}
    for pos, kind in enumerate(kinds):
        if kind == TEXT:
            parents[pos] = stack[-1].start
            if keys[pos] not in fixed_keys:
                stack[-1].weight += weights[pos]
        elif kind == END:
            span = stack.pop()
            span.end = pos
            if stack:
                stack[-1].weight += span.weight
        else:
            stack.append(_Span(pos))
            spans.append(stack[-1])
    return spans, parents
