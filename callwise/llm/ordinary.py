"""Labelled samples of ordinary long strings: identifiers, words, paths and numbers as texts and code hold them."""

from __future__ import annotations

import random
import string

WORDS = """
the of and to in is that for it with as was on be by this are from or at an not have had but which you they all we can
her his has there been if more when will would who so no she do what up out about into than them only other new some could
time these two may then first any my now such like our over man me even most made after also did many before must through
back years where much your way well down should because each just those people how too little state good very make world
still own see men work long get here between both life being under never day same another know while last might us great
old year off come since against go came right used take three small large next early young important few public bad able
account active address admin after alert alias align amount analysis anchor answer append application archive argument array
article asset assign async attach attribute audio author auto average background backup badge balance base batch binary
block board body book boolean border bottom branch bridge browser buffer build button byte cache calculate calendar call
cancel capture card case category cell center chain change channel character chart check child choice city class clean clear
click client clock clone close cloud cluster code collection color column command comment commit common company compare
complete component compute condition config configuration confirm connect connection console constant contact container
content context control convert copy core count country create credit current cursor custom customer daily dashboard data
database date debug decode default delete delivery deploy depth description design desktop detail device dialog dictionary
different digital direction directory disable discount discovery display distance document domain double download draft
drive driver duration dynamic edge edit education element email employee empty enable encode end engine entity entry
environment equal error estimate event example exception exchange execute exist expand expect experience export expression
extension external extract factory fail false family feature feedback fetch field figure file filter final find fix flag
float folder follow font footer force form format forward found frame framework free frequency function future gallery game
gateway general generate global graph grid group guide handle handler hash header health height help hidden high history
home host hour house icon identifier ignore image import include index industry info information init initialize inner input
insert inside install instance integer interface internal international internationalisation invalid invoice item iterator
java job join journal json jump keep kernel keyboard keyword kind label language latest launch layer layout lead learn left
length level library license light limit line link linux list listen load local location lock logger login logic loop low
machine mail main manage manager manual map margin market mask master match matrix maximum measure media medium member
memory menu merge message metadata method metric middle migration minimum minute missing mobile mode model modify module
money monitor month mount mouse move multiple music name native navigation network news node normal notification null number
object office offset online open operation operator option order organization origin output overflow override overview owner
package padding page panel parameter parent parse partition party password patch path pattern payment pending percent
performance permission person phone photo physical picture pixel place plan platform player plugin point policy pool popular
port position post power prefix prepare present preview previous price primary print priority private problem process
product production profile program progress project promise property protocol provider proxy public publish purchase push
python quality quantity query question queue quick quote radio random range rate raw read ready reason receive recent record
recursive redirect reference refresh region register registry release remote remove render repeat replace reply report
repository request require research reset resize resolve resource response restore result retry return reverse review right
role root rotate route router row rule runtime safe sale sample save scale schedule schema school science scope score screen
script scroll search season second section security segment select send sensor sequence serial series server service session
setting setup shadow shape share sheet shell shop short show side signal signature simple single site size skip slide slot
smart snapshot social socket software solution sort source space special speed split stack staff standard start state static
station status step stop storage store story stream street string strong structure student style submit subject success
suffix summary supply support switch symbol sync syntax system table target task team technology template temporary terminal
test text theme thread threshold thumbnail ticket title toggle token toolbar tools top total touch track trade traffic train
transaction transfer transform translation transport travel tree trigger true trust type under undefined unique unit university
unknown unlock update upgrade upload usage user utility valid validate value variable vector vendor verify version vertical
video view virtual visible visit volume wait wallet warning watch water weather website week weight width widget window
windows wireless wizard worker workflow workspace wrapper write wrong yellow zero zone zoom average awareness responsibility
characteristics understanding environmental relationship government development management professional communication
straightforward extraordinary acknowledge subsequently approximately unfortunately nevertheless knowledgeable
der die und das nicht von sie ist des sich mit dem dass ein eine auf als auch werden aus hat oder aber wird noch nach einer
bei einem über wenn nur zur schon mehr durch man sein wurde sehr gegen vom können haben zwischen immer Jahre heute wieder
unter alle Zeit Menschen Arbeit Gesellschaft Wirtschaft Entwicklung Bundesregierung Versicherung Geschwindigkeit
Wissenschaft Universität Verantwortung Möglichkeit Öffentlichkeit Zusammenarbeit Krankenhaus Lebensmittel Verwaltung
Rechtsschutz Gesundheit Schwierigkeit Beschreibung Einstellungen Verpflichtung Aufenthalt Genehmigung Abschnitt Straße
Bahnhof Flughafen Wohnung Rechnung Bestellung Kunden Dienst Pflege Schule Kraftfahrzeug Wettbewerb Freundschaft Zeitung
les des est pas pour que qui dans une sur avec plus par ils nous mais vous tout fait être cette comme sont deux même aussi
leur bien temps où sans peut tous entre après monde encore années jours gouvernement développement établissement
environnement renseignements quelquefois aujourd maintenant beaucoup travail question heureux meilleur bureau chapeau
politique économique naturellement probablement constitution organisation national entreprise marché recherche nouvelle
los las una por con para como pero sus este entre cuando muy sin sobre ser tiene también hasta hay donde quien desde todo
nos durante estados mismo año años gobierno desarrollo información empresa trabajo ciudad mientras siempre nuestro mundo
responsabilidad conocimiento administración rápidamente especialmente universidad construcción mayor izquierda pequeño
""".split()

#: Short parts of names, paths and addresses.
PARTS = """
id db io js css html xml csv pdf png jpg svg py src lib bin usr var tmp etc opt dev www http https api url uri sql ssl tls tcp
udp dns ip vpn cpu gpu ram usb ui ux sdk cli ctx cfg conf env arg args kwargs param params tmpl msg err idx ptr str int num len
max min avg sum std obj func fn cb btn img nav req res resp addr auth utf ascii iso utc gmt jan feb mar apr jun jul aug sep oct
nov dec mon tue wed thu fri sat sun de en fr es it nl org com net gov edu info blog wiki docs faq v1 v2 x86 64 32bit sha256 md5
base64 utf8 i18n l10n k8s h264 mp3 mp4 2d 3d a4 b2b win32 amd64 arm64 py3 log4j oauth2 http2 ipv4 ipv6
""".split()


def _number(rng: random.Random) -> str:
    """A count, a year, a date or a longer number."""
    kind = rng.randrange(4)
    if kind == 0:
        return str(rng.randrange(100))
    if kind == 1:
        return str(rng.randrange(1900, 2100))
    if kind == 2:
        return f"{rng.randrange(1990, 2040)}{rng.randrange(1, 13):02}{rng.randrange(1, 29):02}"
    return "".join(rng.choices(string.digits, k=rng.randrange(3, 24)))


def _word(rng: random.Random) -> str:
    word = rng.choice(PARTS if rng.random() < 0.15 else WORDS)
    return word.encode("ascii", "ignore").decode()


def _camel(words: list[str], rng: random.Random) -> str:
    first = words[0].lower() if rng.random() < 0.5 else words[0].capitalize()
    return first + "".join(w.capitalize() if rng.random() < 0.9 else w.upper() for w in words[1:])


#: Ways to write several words as one string; those listed twice are the most common.
SPELLINGS = [
    lambda words, rng: "_".join(words).lower(),
    lambda words, rng: "_".join(words).lower(),
    lambda words, rng: "_".join(words).upper(),
    _camel,
    _camel,
    lambda words, rng: "-".join(words).lower(),
    lambda words, rng: "-".join(w.capitalize() for w in words),
    lambda words, rng: "".join(words).lower(),
    lambda words, rng: rng.choice(["", "/"]) + "/".join(words),
    lambda words, rng: "/".join(words).upper(),
    lambda words, rng: "".join(rng.choice("-_/=+") * rng.randint(1, 2) + w for w in words),
]


def ordinary_strings(count: int, seed: int = 6) -> list[bytes]:
    """Names, compound words, paths and address parts; one in six is a number, a ruled line or an alphabet."""
    rng, out = random.Random(seed), []
    for i in range(count):
        if i % 12 == 0:
            out.append(rng.choice(["", "-", "/", "_"]).join(_number(rng) for _ in range(rng.randint(2, 6))))
        elif i % 24 == 6:
            out.append(rng.choice("-=_/+" + string.ascii_letters) * rng.randrange(20, 80))
        elif i % 24 == 18:
            out.append(rng.choice([string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters]) + rng.choice(["", string.digits]))
        else:
            words = [_number(rng) if rng.random() < 0.08 else _word(rng) for _ in range(rng.randint(3, 7))]
            out.append(rng.choice(SPELLINGS)(words, rng))
    return [s.encode() for s in out]
