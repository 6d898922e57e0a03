"""Invented web pages on which the main-text model is trained.

The attribute ``main`` marks an element whose text belongs to the article, and
``aside`` one inside it whose text does not. The model never sees either.
"""

PROSE = (
    "The council met on Tuesday to settle the budget, and most members stayed until midnight.",
    "Rain is expected in the north; farmers there have waited for it since early spring.",
    "Wer den Fluss kennt, der weiß, dass er im März über die Ufer tritt.",
    "Les habitants de la vallée ont repris le travail après trois jours de fête.",
    "El puerto abrió de nuevo al amanecer, y los barcos salieron uno tras otro.",
    "She wrote the first draft in a week. The second took four years, three editors and a move across the sea.",
    "Prices rose by 4 % last month.",
    "A short note.",
)

MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>World news</a></li><li><a href='/c'>Contact</a></li></ul>"
P = ["<p>" + s + "</p>" for s in PROSE]

PAGES = (
    f"<html><head><title>{PROSE[0]}</title></head><body><nav>{MENU}</nav><div class='ad'>{PROSE[6]} Buy now.</div>"
    f"<article main><h1>Budget settled</h1>{P[0]}{P[1]}<p>{PROSE[5]}<p>{PROSE[6]}</article>"
    f"<footer>&copy; paper.example &middot; {PROSE[2]}</footer></body></html>",

    f"<body><header><a href='/'>The Daily</a><p>News since 1900</p></header><main main><h1>Regen</h1><h2>Im Norden</h2>{P[2]}"
    f"{P[1]}<ul><li>{PROSE[3]}</li><li>{PROSE[7]}</li></ul></main><aside><h3>Most read</h3>{MENU}{P[4]}</aside>"
    f"<section class='comments'><h3>3 comments</h3>{P[5]}{P[0]}</section><footer><p>Imprint</p></footer></body>",

    f"<body><div id='header'><div class='menu'>{MENU}</div></div><div id='content' main><h1>Valley</h1>{P[3]}{P[4]}"
    f"<div class='advert' aside>{PROSE[0]}</div><blockquote>{PROSE[5]}</blockquote>{P[7]}</div>"
    f"<div id='sidebar'>{P[1]}{MENU}</div><div class='comment-list'><div class='comment'>{PROSE[3]}</div>"
    f"<div class='comment'>{PROSE[4]}</div></div><div id='footer'>All rights reserved. {PROSE[6]}</div></body>",

    f"<body><div class='cookie-notice'><p>We use cookies to improve this site. {PROSE[1]}</p><button>Accept</button></div>"
    f"<nav>{MENU}</nav><article main><header><h1>Harbour</h1></header>{P[4]}<table><tr><td>Ships</td><td>12</td></tr></table>"
    f"<form aside><p>Subscribe to our newsletter: {PROSE[0]}</p></form>{P[5]}<aside aside>{P[2]}</aside>{P[6]}</article>"
    f"<div class='newsletter'><form>{P[0]}</form></div></body>",

    f"<body><nav>{MENU}{MENU}</nav><div class='ad'>{PROSE[3]}</div><article main><h1>{PROSE[4]}</h1>{P[7]}</article>"
    f"<footer>&copy; port.example {PROSE[5]}</footer></body>",

    f"<body><div class='banner promo'>{PROSE[4]}</div><div class='post' main><h1>Draft</h1>{P[5]}{P[3]}{P[7]}{P[0]}</div>"
    f"<div class='related'><h4>More stories</h4>{MENU}{P[6]}</div><div id='disqus_thread' class='comments'>{P[1]}{P[2]}</div></body>",

    f"<body><h1 main>Plain page</h1><p main>{PROSE[1]}</p><p main>{PROSE[2]}</p><p main>{PROSE[5]}</p>"
    f"<div class='footer'>{PROSE[7]}</div></body>",

    f"<body><div class='notice'>{PROSE[0]}</div><article main><h2>Fest</h2><div>{PROSE[3]}</div><div>{PROSE[1]}</div>"
    f"<section class='comments' aside>{P[4]}{P[7]}</section></article><footer>{P[2]}{P[3]}</footer></body>",
)
