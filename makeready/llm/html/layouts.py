"""Generate synthetic pages with known main text, to train the extractor on common web layouts.

A page identifies its sections with HTML5 elements, class names or neither, so the model must also
learn from text density and position. The text is filler, since no feature depends on the words.
"""

from random import Random

from makeready.llm.html.dom import ATTRIBUTE_HINTS

_PARAGRAPH_TEMPLATES = ("<p>{}</p>", "<div>{}</div>", "{}<br><br>")


def composed_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.main_text)


class _PageGenerator(Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.main_text = []
        self.element_rate, self.class_rate = self.choice(
            [
                (1, 0),
                (1, 1),
                (1, 1),
                (0.5, 1),
                (0, 1),
                (0, 1),
                (0.5, 0.6),
                (0, 0.5),
                (0, 0),
            ]
        )

    def page(self) -> str:
        if self.random() < 0.08:
            return (
                self.story(0.5)
                if self.random() < 0.6
                else self.block(self.choice(_PARAGRAPH_TEMPLATES))
            )
        article = self.maybe(0.96, self.story)
        sections = [
            self.maybe(0.15, self.menu),
            self.maybe(0.3, self.intrusion),
            article,
        ]
        sections += [self.maybe(0.3, self.related), self.maybe(0.4, self.comments)]
        main_column = "".join(sections)
        main_column = self.choice(
            [main_column, self.part("main", "content", main_column)]
        )
        columns = self.sample([main_column, self.maybe(0.5, self.sidebar)], 2)
        grids = [
            "<div>{}{}</div>",
            "<div id=has-sidebar>{}{}</div>",
            "<table><td>{}<td>{}</table>",
        ]
        middle = self.choice(["{}{}"] * 5 + grids).format(*columns)
        top = self.maybe(0.2, self.intrusion) + self.maybe(0.6, self.masthead)
        bottom = self.maybe(0.9, self.footer) + self.maybe(0.2, self.intrusion)
        body = top + self.maybe(0.7, self.menu) + middle + bottom
        common_layouts = [body, body, f"<div>{body}</div>"]
        return self.choice(common_layouts * 4 + [f"<form>{body}</form>"])

    def maybe(self, probability: float, factory) -> str:
        return factory() if self.random() < probability else ""

    def several(self, min_count: int, max_count: int, factory) -> str:
        return "".join(factory() for _ in range(self.randint(min_count, max_count)))

    def part(self, element: str, hint: str, inner_html: str) -> str:
        """Wrap ``inner_html`` in an element whose tag and class follow this page's markup style."""
        tag = element if self.random() < self.element_rate else "div"
        has_class_hint = self.random() < max(
            self.class_rate, 0.7 * self.element_rate * (tag == "div")
        )
        class_name = (
            self.choice(ATTRIBUTE_HINTS[hint].split()) if has_class_hint else "x1"
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def filler(self, median_length: int, char: str = "b") -> str:
        return char * (2 + int(median_length * self.lognormvariate(0, 0.6)))

    def main(self, median_length: int) -> str:
        self.main_text.append(self.filler(median_length, "m"))
        return self.main_text[-1]

    def link(self, median_length: int = 8) -> str:
        return f'<a href="/">{self.filler(median_length)}</a>'

    def links(self, median_length: int = 8) -> str:
        if self.random() < 0.3:
            return self.several(
                2, 7, lambda: self.link(median_length) + self.choice([" ", " | "])
            )
        return f"<ul>{self.several(1, 7, lambda: f'<li>{self.link(median_length)}</li>')}</ul>"

    def heading(self) -> str:
        return f"<h3>{self.filler(12)}</h3>"

    def blurb(self, median_length: int) -> str:
        text = self.filler(median_length) + self.maybe(0.3, self.link)
        return self.choice([text, f"<p>{text}</p>"])

    def menu(self) -> str:
        return self.part("nav", "menu", self.links())

    def masthead(self) -> str:
        site_name = self.choice([self.link(15), self.link(15), self.filler(15)])
        site_name = self.choice(
            [site_name, site_name, f"<div>{site_name}</div>", f"<h1>{site_name}</h1>"]
        )
        inner_html = (
            site_name
            + self.maybe(0.4, lambda: self.blurb(40))
            + self.maybe(0.5, self.menu)
        )
        return self.part("header", "head", inner_html + self.maybe(0.2, self.form))

    def footer(self) -> str:
        inner_html = self.maybe(0.4, self.links) + self.several(
            1, 2, lambda: self.blurb(70)
        )
        return self.part("footer", "foot", inner_html)

    def intrusion(self) -> str:
        inner_html = self.blurb(self.choice([40, 150])) + self.maybe(
            0.3, lambda: "<button>bb</button>"
        )
        return self.part(self.choice(["div", "div", "aside"]), "intrusion", inner_html)

    def form(self) -> str:
        fields = (
            f"<label>{self.filler(10)}</label><input><button>{self.filler(6)}</button>"
        )
        return f"<form>{self.maybe(0.5, lambda: self.blurb(60))}{fields}</form>"

    def related(self) -> str:
        def make_teaser() -> str:
            return self.part(
                "article", "side", f"<h4>{self.link(35)}</h4>{self.blurb(70)}"
            )

        inner_html = (
            self.links(35) if self.random() < 0.7 else self.several(2, 4, make_teaser)
        )
        element = self.choice(["aside", "div"])
        return self.part(element, "side", self.maybe(0.7, self.heading) + inner_html)

    def sidebar(self) -> str:
        def make_about() -> str:
            return self.heading() + self.blurb(200)

        widgets = self.several(
            1, 3, lambda: self.choice([self.related, self.intrusion, make_about])()
        )
        return self.part("aside", "side", widgets)

    def comments(self) -> str:
        element = self.choice(["div", "article", "li"])
        median_length = self.choice([60, 150, 400])
        make_author = self.choice(
            [self.link, lambda: f"<div>{self.filler(12)}</div>", str]
        )

        def make_comment() -> str:
            body = self.several(1, 2, lambda: f"<p>{self.filler(median_length)}</p>")
            body = self.choice([body, body, self.part("div", "content", body)])
            return self.part(element, "comments", make_author() + body)

        inner_html = self.maybe(0.7, self.heading) + self.several(1, 6, make_comment)
        return self.part("div", "comments", inner_html + self.maybe(0.3, self.form))

    def story(self, unwrapped_rate: float = 0.06) -> str:
        title_tag = self.choice(["h1"] * 9 + ["h2"])
        median_length = self.choice([8, 40, 40])
        title = self.maybe(
            0.92, lambda: f"<{title_tag}>{self.main(median_length)}</{title_tag}>"
        )
        title = self.choice([title, title, title, self.part("header", "head", title)])
        template = self.choices(_PARAGRAPH_TEMPLATES, [8, 1, 1])[0]
        body = self.several(1, self.choice([2, 6, 20]), lambda: self.block(template))
        body = self.choice([body, body, self.part("div", "content", body)])
        trailing_html = self.maybe(0.1, self.footer) + self.maybe(
            0.1 * self.class_rate, self.comments
        )
        inner_html = title + body + trailing_html
        return (
            inner_html
            if self.random() < unwrapped_rate
            else self.part("article", "content", inner_html)
        )

    def block(self, template: str) -> str:
        def make_paragraph() -> str:
            text = self.main(self.choice([4, 40, 200, 200, 500]))
            if self.random() < 0.2:
                link_length = self.randint(1, min(40, len(text) // 2))
                text = f'{text[link_length:]}<a href="/">{text[:link_length]}</a>'
            return template.format(text)

        def make_items(tag: str, median_length: int) -> str:
            return self.several(
                2, 4, lambda: f"<{tag}>{self.main(median_length)}</{tag}>"
            )

        extra_factories = [
            lambda: f"<h2>{self.main(25)}</h2>{make_paragraph()}",
            lambda: f"<section><h2>{self.main(25)}</h2>{self.several(1, 3, make_paragraph)}</section>",
            lambda: f"<ul>{make_items('li', self.choice([12, 60]))}</ul>",
            lambda: f"<table>{self.several(1, 3, lambda: '<tr>' + make_items('td', 10))}</table>",
            lambda: f"<blockquote>{make_paragraph()}</blockquote>",
            lambda: f"<figure><img><figcaption>{self.main(40)}</figcaption></figure>",
        ]
        # Without a class hint, a notice inside the article is indistinguishable from a paragraph.
        notice_factories = [self.intrusion] * 3 if self.class_rate == 1 else []
        make_boilerplate = self.choice(
            [self.related, self.form, self.menu, *notice_factories]
        )
        return (
            make_paragraph()
            + self.maybe(0.2, self.choice(extra_factories))
            + self.maybe(0.08, make_boilerplate)
        )
