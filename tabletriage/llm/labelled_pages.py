"""Labelled web pages for training the main-text model, put together from labelled parts.

Elements of the article carry ``data-main="1"``, parts within it that don't belong to it
``data-main="0"``; all others inherit their parent's label. The wording is invented.
"""

from __future__ import annotations

import itertools
import random

WORDS = ("the road along a quiet harbour was repaired before winter and people from both towns came to see "
         "how new lamps changed evening walks while some asked what it had cost").split()

#: What surrounds or interrupts an article.
AROUND = """
<nav><ul>{links}</ul></nav>
<nav class="menu main-menu"><a href="/">{s}</a><a href="/b">{s}</a></nav>
<header><div class="logo">{s}</div><ul>{links}</ul></header>
<header class="site-header"><p>{s}</p></header>
<div class="header"><a href="/">{s}</a><p>{s}</p></div>
<div id="top-nav" class="navbar navigation">{links}</div>
<div class="ad">{t}</div>
<div class="ads advert advertisement"><p>{t}</p></div>
<div class="banner promo sponsored"><a href="/x">{t}</a></div>
<aside><h3>{s}</h3><p>{t}</p></aside>
<aside class="sidebar"><ul>{links}</ul><p>{l}</p></aside>
<div id="sidebar" class="widget"><h4>{s}</h4><p>{l}</p></div>
<div class="cookie-notice notice"><p>{t}</p><button>{s}</button></div>
<div id="cookie-consent" class="popup overlay modal">{t}</div>
<div class="alert message" role="alert">{t}</div>
<form action="/search"><label>{s}</label><input name="q"><select><option>{s}<option>{s}</select></form>
<form class="newsletter subscribe signup"><p>{t}</p><textarea>{s}</textarea></form>
<div class="newsletter subscribe"><p>{t}</p></div>
<section id="comments" class="comments"><h2>{s}</h2><div class="comment"><p>{l}</p></div><div class="comment"><p>{t}</p></div></section>
<div class="comment-list reader-comments discussion"><article class="comment"><p>{l}</p></article><p>{t}</p></div>
<ol class="responses replies"><li>{l}</li><li>{t}</li></ol>
<div class="related related-posts recommended"><h3>{s}</h3><ul>{links}</ul></div>
<div class="share social-links"><a href="/f">{s}</a><a href="/t">{s}</a></div>
<ul class="breadcrumb breadcrumbs">{links}</ul>
<div class="pagination pager"><a href="/2">{s}</a></div>
<footer>{s}</footer>
<footer class="site-footer"><p>{l}</p><ul>{links}</ul></footer>
<div id="footer" class="footer copyright legal"><p>{t}</p></div>
""".strip().split("\n")

#: What holds an article.
HOLDERS = """
<article data-main="1">{body}</article>
<main><article data-main="1">{body}</article>{inner}</main>
<main data-main="1">{body}</main>
<div class="content" data-main="1">{body}</div>
<div id="content" class="page"><div class="post-body entry-content" data-main="1">{body}</div>{inner}</div>
<div class="wrapper container"><div class="article-text story" data-main="1">{body}</div></div>
<section class="post" data-main="1">{body}</section>
<div role="main" data-main="1">{body}</div>
<table><tr><td>{inner}</td><td data-main="1">{body}</td></tr></table>
<div data-main="1">{body}</div>
""".strip().split("\n")

#: Parts of an article.
BLOCKS = """
<h1>{s}</h1>|<h2>{s}</h2>|<p>{l}</p>|<p>{l}</p>|<p>{t}</p>|<p>{s}</p>|<p>{t} <a href="/y">{s}</a> {t}</p>|<ul><li>{t}</li><li>{s}</li></ul>
<blockquote><p>{t}</p></blockquote>|<figure><img src="a.png"><figcaption>{t}</figcaption></figure>|<pre>{t}</pre>
<div><p>{l}</p><p>{s}</p></div>|<table><tr><th>{s}</th><td>{s}</td></tr></table>|<section><h3>{s}</h3><p>{l}</p></section>|<ol><li>{l}</li></ol>
""".strip().replace("\n", "|").split("|")


def labelled_pages(count: int = 200, seed: int = 5) -> list[str]:
    """``count`` pages that cover every part; the same ones for a seed."""
    rng = random.Random(seed)
    around, holders, blocks = (itertools.cycle(rng.sample(x, len(x))) for x in (AROUND, HOLDERS, BLOCKS))

    def fill(part: str) -> str:
        def words(low: int, high: int) -> str:
            text = " ".join(rng.choices(WORDS, k=rng.randint(low, high))).capitalize()
            return text + rng.choice([".", ".", "!", ""])

        for mark, low, high in (("{s}", 1, 6), ("{t}", 6, 25), ("{l}", 25, 120)):
            while mark in part:
                part = part.replace(mark, words(low, high), 1)
        return part.replace("{links}", "".join(f'<li><a href="/{k}">{words(1, 3)}</a></li>' for k in range(rng.randint(2, 8))))

    pages = []
    for _ in range(count):
        body = [next(blocks) for _ in range(rng.randint(1, 9))]
        if rng.random() < 0.6:
            body.insert(rng.randint(1, len(body)), next(around).replace(">", ' data-main="0">', 1))
        page = next(holders).replace("{body}", "".join(body)).replace("{inner}", next(around))
        before, after = ("".join(next(around) for _ in range(rng.randint(0, 3))) for _ in range(2))
        pages.append(fill(f"<html><head><title>{{s}}</title></head><body>{before}{page}{after}</body></html>"))
    return pages
