"""Web pages with their main text marked, to train the extraction of articles.

The pages and all words in them are made up. They are put together from the parts
below at random: menus, notices, adverts, forms and comments around an article, and
some of them inside it. ``data-content`` says whether an element belongs to the
main text; what stands inside it follows, unless it is marked itself.
"""

from __future__ import annotations

import random

AROUND = (
    "<nav {no}><ul>{links}</ul></nav>",
    '<div {no} class="main-menu">{links}</div>',
    "<header {no}><a href='/'>{short}</a><p>{short}</p></header>",
    '<div {no} id="page-header"><h2>{short}</h2>{links}</div>',
    "<ol {no} class='breadcrumbs'>{links}</ol>",
    '<div {no} class="cookie-notice"><p>{prose}</p><button>{word}</button></div>',
    "<div {no} class='alert'>{prose}</div>",
    '<div {no} class="ad">{prose}</div>',
    '<div {no} id="sponsored"><p>{prose}</p><a href="/">{short}</a></div>',
    "<aside {no}><h3>{short}</h3><p>{prose}</p><ul>{links}</ul></aside>",
    '<div {no} class="sidebar"><h3>{short}</h3><ul>{links}</ul></div>',
    "<form {no}><p>{short}</p><label>{word}</label><input><button>{word}</button></form>",
    '<div {no} class="newsletter"><h3>{short}</h3><form><p>{prose}</p><input></form></div>',
    '<div {no} class="share">{links}</div>',
)
AFTER = (
    '<section {no} class="comments"><h3>{short}</h3><div class="comment"><b>{word}</b><p>{prose}</p></div>'
    '<div class="comment"><p>{prose} {prose}</p></div></section>',
    '<ul {no} id="comment-list"><li><p>{prose}</p></li><li><p>{prose}</p></li></ul>',
    '<div {no} class="related"><article><h4>{short}</h4><p>{prose}</p></article></div>',
    "<footer {no}>&copy; {short} &middot; {prose}</footer>",
    '<div {no} id="footer"><p>{prose}</p>{links}</div>',
    "<aside {no}><p>{prose}</p></aside>",
)
ARTICLE = (
    "<article {yes}>{parts}</article>",
    "<main {yes}>{parts}</main>",
    "<main {yes}><article>{parts}</article></main>",
    '<div {yes} class="post-content">{parts}</div>',
    '<section {yes} id="story">{parts}</section>',
    "<div {yes}>{parts}</div>",
    "<div {yes}><div>{parts}</div></div>",
)
PARTS = (
    "<p>{prose} {prose} {prose}</p>",
    "<p>{prose}</p>",
    "<p>{short}</p>",
    "<p><b>{short}<br><p>{prose}",
    "<p>{prose} <a href='/'>{short}</a> {prose}</p>",
    "<h2>{short}</h2>",
    "<ul><li>{prose}</li><li>{short}</li></ul>",
    "<blockquote>{prose}</blockquote>",
    "<table><tr><th>{word}</th><td>{short}</td></tr><tr><td>{word}</td><td>{word}</td></tr></table>",
    "<figure><img><figcaption>{short}</figcaption></figure>",
    "<header><h1>{short}</h1><p>{short}</p></header>",
    "<div>{prose}</div>",
    "<pre>{prose}</pre>",
)


def made_up_page(rnd: random.Random) -> str:
    """One page; equal states of ``rnd`` give equal pages."""

    def words(n: int) -> str:
        return " ".join("".join(rnd.choices("abdeilmnorstu", k=rnd.randint(2, 9))) for _ in range(n))

    def fill(part: str) -> str:
        texts = {
            "word": words(1),
            "short": words(rnd.randint(2, 7)),
            "prose": words(rnd.randint(5, 40)).capitalize() + ".",
            "links": "".join(f"<li><a href='/'>{words(rnd.randint(1, 2))}</a></li>" for _ in range(rnd.randint(2, 8))),
        }
        return part.format(yes='data-content="yes"', no='data-content="no"', parts="{parts}", **texts)

    def some(parts: tuple[str, ...], most: int) -> str:
        return "".join(fill(part) for part in rnd.choices(parts, k=rnd.randint(0, most)))

    parts = [fill(rnd.choice(PARTS)) for _ in range(rnd.randint(1, 12))]
    if rnd.random() < 0.8:
        parts.insert(0, fill("<h1>{short}</h1>"))
    if rnd.random() < 0.4:
        parts.insert(rnd.randint(1, len(parts)), fill(rnd.choice(AROUND[5:])))
    article = fill(rnd.choice(ARTICLE)).replace("{parts}", "".join(parts))
    body = some(AROUND, 5) + article + some(AROUND[7:], 2) + some(AFTER, 3)
    if rnd.random() < 0.3:
        body = f'<div class="{rnd.choice(["wrapper", "page", "container", "row"])}">{body}</div>'
    return f"<html><head><title>{words(3)}</title></head><body>{body}</body></html>"
