"""Synthetic sites modelled on common CMS layouts, written independently of the labeller's training layouts."""

from __future__ import annotations

import re
from random import Random

from tests.llm.corpus import generate_text

# The article is {title} plus either {body} or its halves, {first} and {second}. All other placeholders are boilerplate.
SITE_TEMPLATES = {
    "semantic": """<header><h1>{name}</h1><p>{line}</p></header><nav>{menu}</nav><article><h2>{title}</h2>{body}
        </article><div class=comments><div class=comment><p>{text}</p></div></div><footer>{line}</footer>""",
    "blog": """<header id=masthead><p><a>{name}</a></p><p>{line}</p><nav>{menu}</nav></header><div id=content><main>
        <article class='post tag-search'><header class=entry-header><h1>{title}</h1><div class=entry-meta>{name}</div>
        </header><div class=entry-content>{body}</div><footer>{menu}</footer></article><div id=comments><h2>{name}</h2>
        <ol><li><article><footer>{name}</footer><div class=comment-content><p>{text}</p></div></article></ol></div>
        </main><aside><section class=widget><h2>{name}</h2>{menu}</section></aside></div><footer>{line}</footer>""",
    "ids": """<div id=header><h1>{name}</h1></div><div id=nav>{menu}</div><div id=content><h2>{title}</h2>{body}</div>
        <div id=sidebar><h3>{name}</h3><p>{text}</p>{menu}</div><div id=footer>{line}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td colspan=2>&copy; {line}</table>""",
    "roles": """<div role=banner>{name}</div><div role=navigation>{menu}</div><div role=main><h1>{title}</h1>{first}
        <div role=alert>{line}</div>{second}</div><div role=complementary><p>{text}</p></div>""",
    "inline adverts": """<nav>{menu}</nav><article><h1>{title}</h1>{first}<ins class=adsbyexample>{line}</ins>
        <span class=sponsored>{line}</span>{second}</article><footer>{line}</footer>""",
    "names run together": """<div id=topnav>{menu}</div><div id=cookiebanner><p>{text}</p></div><div id=maincontent>
        <h1>{title}</h1>{first}<div class=adbox>{line}</div>{second}<div class=sharebar>{line}</div></div>
        <div id=commentlist><p>{text}</p><p>{text}</p></div><div id=sitefooter><p>{text}</p></div>""",
    "teasers": """<nav>{menu}</nav><main><article><h1>{title}</h1>{body}</article><section><h2>{name}</h2>
        <article><h3><a>{line}</a></h3><p>{text}</p></article><article><h3><a>{line}</a></h3><p>{text}</p></article>
        </section></main><footer>{line}</footer>""",
    "manual": """<div class=navbar>{menu}</div><div class=document><section><h1>{title}</h1>{first}</section>
        <section>{second}</section></div><div class=footer>{line}</div>""",
    "no wrapper": """<dialog open><p>{text}</p></dialog><nav>{menu}</nav><h1>{title}</h1>{body}
        <address>{line}</address><footer>{line}</footer>""",
}


def generate_page(site: str, rng: Random) -> tuple[str, str]:
    """Fill the site's template with random words and return the HTML and the expected article text."""

    def generate_words(min_words: int, max_words: int) -> str:
        return generate_text(
            rng, rng.randint(min_words, max_words), words_per_line=max_words
        )

    title = generate_words(3, 9)
    texts = [generate_words(20, 90) + "." for _ in range(rng.randint(2, 8))]
    paragraphs = [f"<p>{text}</p>" for text in texts]
    generators = {
        "title": lambda: title,
        "body": lambda: "".join(paragraphs),
        "first": lambda: "".join(paragraphs[: len(texts) // 2]),
        "second": lambda: "".join(paragraphs[len(texts) // 2 :]),
        "menu": lambda: "<ul>"
        + "".join(f"<li><a href=/>{generate_words(1, 2)}</a>" for _ in range(5))
        + "</ul>",
        "name": lambda: generate_words(1, 3),
        "line": lambda: generate_words(8, 20),
        "text": lambda: generate_words(20, 90) + ".",
    }
    return re.sub(
        r"\{(\w+)}", lambda match: generators[match[1]](), SITE_TEMPLATES[site]
    ), "\n\n".join([title, *texts])
