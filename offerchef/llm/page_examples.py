"""Training data for the page labeller: labelled block sequences for an unlabelled crawl.

Labels are inferred from pages that mark up their article with semantic HTML elements. Synthetic
pages, whose labels are known by construction, cover sites that use class names or no hints at all.
"""

import random

from offerchef.llm.html_blocks import Block, extract_leaf_blocks, build_mark_mask

LabelledPage = tuple[list[Block], list[bool]]

_BOILERPLATE_MASK = build_mark_mask(
    "nav aside footer dialog menu .comment .teaser .advert .hidden"
)
_INNER_BOILERPLATE_MASK = _BOILERPLATE_MASK | build_mark_mask(
    "form button label .menu .colophon .sidebar .notice .signup"
)
_HEADERS = build_mark_mask("header .masthead")
_HEADINGS = build_mark_mask("h1 h2")

# Boilerplate section type -> (HTML tag, typical class names, typical words).
_PAGE_SECTIONS = {
    "menu": ("nav", "menu navbar main-nav breadcrumb", "Home News About Contact Login"),
    "masthead": ("header", "header site-header masthead", "Welcome to our site"),
    "notice": (
        "div",
        "cookie-banner notice consent",
        "We use cookies to improve this site Accept",
    ),
    "advert": ("div", "ad advert sponsored promo", "Advertisement Buy now and save"),
    "sidebar": ("aside", "sidebar widget side", "Recent posts Archives Categories"),
    "teaser": (
        "aside",
        "related share related-posts",
        "Read more Related articles Share this",
    ),
    "signup": (
        "form",
        "newsletter subscribe search",
        "Subscribe to our newsletter Sign up",
    ),
    "comment": (
        "section",
        "comments comment-list replies",
        "Comments Reply says wrote Posted by",
    ),
    "colophon": (
        "footer",
        "footer site-footer copyright",
        "© All rights reserved Privacy Terms",
    ),
}
_CONTENT_NAMES = (
    "content main post entry-content article-body story main-content".split()
)


def infer_labels_from_markup(blocks: list[Block]) -> list[bool] | None:
    """Label main-text blocks using ``<article>`` or ``<main>``; return None if none qualify."""
    for landmark_mask in (build_mark_mask("article"), build_mark_mask("main")):
        labels = [_is_main(block, landmark_mask) for block in blocks]
        if any(labels):
            return labels
    return None


def _is_main(block: Block, landmark_mask: int) -> bool:
    in_landmark = (block.outer | block.inner) & landmark_mask
    if (
        not in_landmark
        or block.outer & _BOILERPLATE_MASK
        or block.inner & _INNER_BOILERPLATE_MASK
    ):
        return False
    return (
        bool(block.leaf & _HEADINGS)
        or not block.inner & _HEADERS
        and block.link_share < 0.9
    )


def generate_synthetic_pages(count: int, seed: int) -> list[LabelledPage]:
    rng = random.Random(seed)
    return [_PageGenerator(rng).labelled() for _ in range(count)]


class _PageGenerator:
    """Generates one page in a random markup style: semantic elements, class names or neither."""

    def __init__(self, rng: random.Random) -> None:
        self._chance = rng
        self._style = rng.choice(["elements", "elements", "names", "names", "plain"])
        self._main_texts: set[str] = set()

    def labelled(self) -> LabelledPage:
        header = self._parts("notice masthead menu advert", 0.6)
        left = self._parts("sidebar", 0.2)
        right = self._parts("teaser comment sidebar advert", 0.4)
        article = self._article() if self._maybe(0.96) else ""
        content = left + article + right
        if article.startswith("<article") and self._maybe(0.4):
            opening_tag = self._chance.choice(
                ["main", "main", "form", 'div class="has-sidebar"']
            )
            content = f"<{opening_tag}>{content}</{opening_tag.split()[0]}>"
        elif self._style != "elements" and self._maybe(0.25):
            content = f"<table><tr><td>{self._part('menu')}{left}<td>{article}<td>{right}</table>"
        page = self._wrapped(
            header + self._wrapped(content) + self._parts("signup colophon", 0.6)
        )
        page += self._parts("notice", 0.15)
        blocks = extract_leaf_blocks(
            f"<body>{page}</body>" if self._maybe(0.8) else page
        )
        return blocks, [block.text in self._main_texts for block in blocks]

    def _article(self) -> str:
        title = self._main("h1", 2, 12) if self._maybe(0.85) else ""
        if self._style == "elements" and self._maybe(0.2):
            title = f"<header>{title}<p>{self._words(2, 6)}</p></header>"
        body = self._main("p", 15 if self._style == "plain" else 1, 90)
        for _ in range(self._chance.choice([0, 1, 2, 4, 7, 12, 20])):
            body += self._passage()
        body = title + (
            f"<section>{body}</section>" if self._maybe(0.1) else self._wrapped(body)
        )
        if self._style == "plain":
            return f"<div>{body}</div>" if self._maybe(0.7) else body
        body += self._parts("teaser signup colophon comment", 0.12)
        if self._style == "names":
            return f'<div class="{self._chance.choice(_CONTENT_NAMES)}">{body}</div>'
        tag = self._chance.choice(["article", "article", "article class=post", "main"])
        return f"<{tag}>{body}</{tag.split()[0]}>"

    def _passage(self) -> str:
        def generate_elements(tag: str, max_words: int) -> str:
            return "".join(
                self._main(tag, 1, max_words) for _ in range(self._chance.randint(2, 4))
            )

        if self._maybe(0.6):
            tag = "p" if self._maybe(0.9) else "div"
            return self._main(tag, 1, self._chance.choice([5, 40, 150]))
        if self._style != "plain" and self._maybe(0.3):
            return self._part(
                self._chance.choice(sorted(_PAGE_SECTIONS.keys() - {"masthead"}))
            )
        return self._chance.choice(
            [
                lambda: self._main(
                    self._chance.choice(["h2", "h2", "h3", "h4", "h5", "h6"]), 1, 8
                ),
                lambda: f"<ul>{generate_elements('li', 20)}</ul>",
                lambda: f"<ol>{generate_elements('li', 20)}</ol>",
                lambda: f"<dl>{self._main('dt', 1, 3)}{self._main('dd', 3, 30)}</dl>",
                lambda: f"<blockquote>{self._main('p', 5, 50)}</blockquote>",
                lambda: self._main(self._chance.choice(["blockquote", "pre"]), 3, 50),
                lambda: f"<figure>{self._main('figcaption', 3, 15)}</figure>",
                lambda: f"<table><tr>{generate_elements('th', 2)}<tr>{generate_elements('td', 6)}</table>",
                lambda: f"<table><tbody><tr>{generate_elements('td', 6)}</tbody></table>",
                lambda: f"<div hidden>{'<p>' * self._maybe(0.5)}{self._words(1, 60)}</div>",
            ]
        )()

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words)
        link_text = self._words(1, 3)
        if self._maybe(0.15) and len(text) > len(link_text):
            self._main_texts.add(f"{text} {link_text}")
            return f"<{tag}>{text} <a>{link_text}</a></{tag}>"
        self._main_texts.add(text)
        return f"<{tag}>{text}</{tag}>"

    def _parts(self, sections: str, probability: float) -> str:
        return "".join(
            self._part(section)
            for section in sections.split()
            if self._maybe(probability)
        )

    def _part(self, section: str) -> str:
        tag, class_names, _ = _PAGE_SECTIONS[section]
        class_attr = f' class="{self._chance.choice(class_names.split())}"' * (
            self._style != "plain"
        )
        if self._style == "plain" or self._maybe(
            0.8 if self._style == "names" else 0.2
        ):
            tag = "div"
        elif tag not in ("div", "section") and self._maybe(0.7):
            class_attr = ""
        return f"<{tag}{class_attr}>{self._wrapped(self._filling(section))}</{tag}>"

    def _filling(self, section: str) -> str:
        def make_phrase(max_words: int) -> str:
            typical_words = self._chance.choices(
                _PAGE_SECTIONS[section][2].split(), k=self._chance.randint(1, max_words)
            )
            return (
                " ".join(typical_words)
                if self._maybe(0.3)
                else self._words(1, max_words)
            )

        is_plain = self._style == "plain"
        item_range = range(self._chance.randint(1, 5))
        max_body_words = 12 if is_plain else self._chance.choice([12, 90])
        links = "".join(
            f"<li><a>{make_phrase(2 if section == 'menu' else 8)}</a></li>"
            for _ in item_range
        )
        variants = [
            f"<ul>{links}</ul>",
            " | ".join(f"<a>{make_phrase(2)}</a>" for _ in item_range),
        ]
        if section != "menu" or not is_plain:
            variants += [
                make_phrase(max_body_words),
                f"<p>{make_phrase(max_body_words)}</p>",
            ]
        body = self._chance.choice(variants)
        if section == "comment":
            tag = self._chance.choice(
                ["div", "li"] + ["article"] * (self._style == "elements")
            )
            author = f"<div><a>{make_phrase(2)}</a></div>" * (
                is_plain or self._maybe(0.5)
            )
            body = "".join(
                f"<{tag}>{author}<p>{self._words(3, max_body_words)}</{tag}>"
                for _ in item_range
            )
        if section != "menu" and self._maybe(0.4):
            tag = self._chance.choice(
                ["h1", "div"] if section == "masthead" else ["h2", "h3", "h4"]
            )
            body = f"<{tag}>{make_phrase(3)}</{tag}>{body}"
        if section in ("signup", "notice") and self._maybe(0.5):
            body += f"<label>{make_phrase(3)}</label><button>{make_phrase(2)}</button>"
        return body

    def _wrapped(self, inner_html: str) -> str:
        if self._maybe(0.7):
            return inner_html
        has_class = self._style != "plain" and self._maybe(0.3)
        return f"<div{' class=content' * has_class}>{inner_html}</div>"

    def _words(self, min_words: int, max_words: int) -> str:
        return self._chance.randbytes(
            3 * self._chance.randint(min_words, max_words)
        ).hex(" ", 3)

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability
