"""Made-up pages with known article text, to train and test the block labeller.

A page is put together from parts as sites of many kinds have them.  Words are random
syllables mixed with phrases common to such parts, so that a model learns the structure
and the typical phrases but no topic.
"""

from __future__ import annotations

import random

#: Element openings by part; what lies inside is not the article.
AROUND = {
    "menu": ["nav", 'ul class="menu"', 'div id="navigation"', 'div class="navbar"', 'ol class="breadcrumb"', 'div role="navigation"', 'div class="main-nav links"', 'ul class="nav tabs"'],
    "header": ["header", 'div id="header"', 'div class="site-header"', 'div class="masthead"', 'div class="top-bar"', 'div role="banner"', 'div class="logo brand"'],
    "footer": ["footer", 'div id="footer"', 'div class="site-footer"', 'div class="copyright"', 'div role="contentinfo"', 'div class="bottom legal"'],
    "sidebar": ["aside", 'div class="sidebar"', 'div id="side-column"', 'div class="widget"', 'section class="related"', 'div class="recommended posts"', 'div role="complementary"', 'div class="right rail"', 'div class="popular trending"'],
    "notice": ['div class="cookie-notice"', 'div id="consent"', 'div class="alert"', 'div class="notice"', 'div class="popup modal"', 'div class="gdpr banner"', 'div role="alert"', 'div class="message warning"', 'div class="paywall"'],
    "advert": ['div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div class="sponsored"', 'div class="promo"', 'div id="banner-ad"', 'aside class="ad"'],
    "form": ["form", 'form class="search"', 'div class="newsletter subscribe"', 'form id="login"', 'div class="signup form"', 'fieldset', 'div role="search"'],
    "comments": ['section id="comments"', 'div class="comments"', 'ol class="comment-list"', 'div class="comment"', 'div id="discussion"', 'div class="replies"', 'section class="responses"', 'div class="user-comment"', 'article class="comment"', 'ul class="reviews"'],
    "share": ['div class="share"', 'div class="social"', 'ul class="tags"', 'div class="meta byline"', 'div class="toolbar print"'],
}
ARTICLE = ["article", "main", 'div id="content"', 'div class="post-content"', 'div class="entry-content"', 'div class="article-body"', 'section class="story"', 'div role="main"', 'div class="text"', "div", 'td class="main"', 'div itemprop="articleBody"', 'div class="post"', 'div class="page"']
PHRASES = {
    "menu": "home about contact news products services blog help login archive",
    "header": "welcome search menu skip to content login language",
    "footer": "© all rights reserved privacy policy terms imprint copyright contact powered by",
    "sidebar": "related articles most read popular more from latest posts see also",
    "notice": "we use cookies accept settings consent this site uses cookies by continuing you agree",
    "advert": "advertisement sponsored buy now offer sale free shipping click here",
    "form": "email subscribe name password search submit send sign up",
    "comments": "reply says posted on comments like report thanks great post wrote ago",
    "share": "share tweet print by updated tags facebook minutes read",
}
#: Stands before the text of every article block and is no part of it.
MARK = "\x02"


class PageMaker:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        letters = self.random.choice(["aeiourstln", "aeiouäöüßschrn", "aeiouéèçltrs", "aeioñórscd", "аеиостнрвл"])
        self.syllables = ["".join(self.random.choices(letters, k=self.random.randint(1, 4))) for _ in range(60)]

    def words(self, least: int, most: int) -> str:
        pick = self.random.choice
        found = ["".join(pick(self.syllables) for _ in range(self.random.randint(1, 4))) for _ in range(self.random.randint(least, most))]
        return " ".join(found).capitalize() + self.random.choice([".", "", ".", "!"])

    def around(self, kind: str) -> str:
        """A part that does not belong to the article."""
        r = self.random
        opening = r.choice(AROUND[kind])
        name = opening.split()[0]
        texts = []
        for _ in range(r.randint(1, 8)):
            phrase = " ".join(r.sample(PHRASES[kind].split(), r.randint(1, 4)))
            long = kind in ("comments", "notice", "advert", "sidebar") and r.random() < 0.5
            texts.append(r.choice([phrase, self.words(4, 40) if long else self.words(1, 4), f"{phrase} {self.words(1, 12)}"]))
        if name in ("ul", "ol") or kind in ("menu", "sidebar", "footer") and r.random() < 0.6:
            body = "".join(f'<li><a href="/">{t}</a></li>' if r.random() < 0.8 else f"<li>{t}</li>" for t in texts)
            body = body if name in ("ul", "ol") else f"<ul>{body}</ul>"
        elif r.random() < 0.4:
            body = texts[0]
        else:
            body = "".join(r.choice([f"<p>{t}</p>", f"<div>{t}</div>", f"<span>{t}</span> ", f"<h3>{t}</h3>"]) for t in texts)
        return f"<{opening}>{body}</{name}>"

    def paragraphs(self) -> list[str]:
        r = self.random
        found = []
        for _ in range(r.choice([1, 2, 3, 5, 8, 13, 20])):
            text = MARK + self.words(*r.choice([(1, 3), (5, 30), (20, 90), (20, 90)]))
            kind = r.random()
            if kind < 0.72:
                found.append(r.choice([f"<p>{text}</p>", f"<p>{text}", f"<p><b>{text}<br>"]))
            elif kind < 0.8:
                found.append(f"<h2>{text}</h2>")
            elif kind < 0.88:
                found.append("<ul>" + "".join(f"<li>{MARK}{self.words(2, 15)}</li>" for _ in range(r.randint(1, 5))) + "</ul>")
            elif kind < 0.94:
                found.append(f"<blockquote>{text}</blockquote>")
            else:
                found.append(f"<table><tr><td>{text}</td><td>{MARK}{self.words(1, 4)}</td></tr></table>")
            if r.random() < 0.06:
                found.append(self.around(r.choice(["advert", "share", "sidebar", "form"])))
        return found

    def page(self) -> str:
        r = self.random
        before = [self.around(k) for k in ("notice", "header", "menu", "advert", "form", "sidebar") if r.random() < 0.45]
        after = [self.around(k) for k in ("share", "comments", "comments", "sidebar", "advert", "form", "notice", "footer") if r.random() < 0.45]
        r.shuffle(before)
        opening = r.choice(ARTICLE)
        title = self.words(2, 10)
        heading = f"<h1>{MARK}{title}</h1>" if r.random() < 0.8 else ""
        body = f"<{opening}>{heading}{''.join(self.paragraphs())}</{opening.split()[0]}>"
        if r.random() < 0.3:
            outer = r.choice(["div", 'div class="container"', 'div id="wrapper"', 'div class="row"'])
            body = f"<{outer}>{body}{after.pop(0) if after and r.random() < 0.5 else ''}</div>"
        return (
            f"<!DOCTYPE html><html><head><title>{title}</title><script>var a = '<p>';</script></head>"
            f"<body>{''.join(before)}{body}{''.join(after)}</body></html>"
        )


def labelled_page(seed: int) -> str:
    """A page whose article blocks begin with ``MARK``; the same for the same seed."""
    return PageMaker(seed).page()
