"""Small raw tables covering data quality edge cases. Names, IDs and contacts are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from leadsieve.rules import Months

MONTHS = Months("2024/12", "2026/03").labels
START = datetime(2025, 1, 1, tzinfo=UTC)

TAXPAYERS = [(170_000_000 + 37_000_001 * n) * 1000 + 1 for n in range(48)]
PERSONS = [
    "0912345678",
    "912345678",
    " 0912345678",
    "1700000001",
    "AB12345",
    "",
    "123456789012",
]
PHONES = ["022000001", "022000002", "22000002", "0000000", "S/N", "", "1700000001"]
ACTIVITIES = [
    ("VENTA DE PAN.", "TIENDAS", " Pan "),
    ('VENTA DE QUESOS, "AL PESO".', "TIENDAS", "Quesos\nfrescos"),
    ("ARREGLO DE MOTORES.", "TALLERES", None),
    ("OBRA DE MUROS.", "CONSTRUCCION", ""),
    ("OFICIO SIN GRUPO.", "", None),
]
ACTIVITY_TEXTS = [text for text, _, _ in ACTIVITIES] + [
    "Venta de pan.",
    "VENTA DE PAN. ",
    "",
    " ",
]
TRADE_NAMES = [
    "DESPENSA LA ESQUINA",
    "ESQUINA\tDEL SOL SOL",
    "MECÁNICA SAN ÑATO S.A.",
    "MECÁNICA PINGÜINO 24H Sol",
    "  LUNA\nNUEVA ESQUINA X ",
    "DE LA",
    "",
]
NAME_WORDS = [
    "ALFA",
    "BRISA",
    "CÓNDOR",
    "CONDOR",
    "DUNA",
    "S.A.",
    "CIA.",
    "LTDA.",
    "& HIJOS",
    "24",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every raw table, deterministically for a given seed."""
    rng = _RandomValueGenerator(seed)
    sites = [
        (ruc, site) for ruc in TAXPAYERS for site in range(1, rng.choice([2, 2, 3, 5]))
    ]
    site_ids = {site: 1000 + 7 * n % 997 for n, site in enumerate(sites)}
    taxpayer_types = {
        ruc: rng.choice(["PERSONA NATURAL", "SOCIEDAD"] * 4 + [""]) for ruc in TAXPAYERS
    }
    tables = {
        "registro_rucs": [
            _make_register_row(rng, ruc, site, taxpayer_types[ruc])
            for ruc, site in sites[3:] + rng.sample(sites[3:], 8)
        ],
        "facturacion": [
            row
            for site in sites[:-12]
            for row in _make_billing_history(rng, site, site_ids)
        ],
        "facturas": [
            _make_invoice_row(rng, rng.choice(sites[:14]), site_ids) for _ in range(700)
        ],
        "catastro": [
            _make_cadastre_row(rng, ruc)
            for ruc in rng.choices([*TAXPAYERS, 5, 6], k=60)
        ],
        "afiliados": [_make_payroll_row(rng) for _ in range(70)],
        "balances": [_make_balance_row(rng) for _ in range(70)],
        "contactos": [_make_contact_row(rng) for _ in range(70)],
        "listas_claves": [
            {"lista": name, "valor": rng.spelling(key)}
            for name, keys in (
                ("representantes", TAXPAYERS),
                ("ventas", [*TAXPAYERS[::5], 99]),
                ("establecimientos", list(site_ids.values())[:10]),
            )
            for key in keys
        ],
        "categorias": [
            {"categoria_principal": category, "subcategoria": subcategory}
            for category, subcategories in (
                ("Comida, fresca", ["Panes", "Quesos", 'Varios, "otros"']),
                ("Ruedas", ["Motores", 'Varios, "otros"', ""]),
                ("Sin sitio", [None]),
            )
            for subcategory in subcategories
        ],
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 80 + 1)
    return {**tables, "actividades": ACTIVITIES}


class _RandomValueGenerator(random.Random):
    def maybe(self, value, null_rate: float = 0.08):
        return None if self.random() < null_rate else value

    def pick(self, *options):
        return self.maybe(self.choice(options))

    def spelling(self, key: int) -> str | None:
        valid_formats = [f"{key}", f"{key:013d}", f" {key} "] * 6
        return self.pick(
            *valid_formats,
            f"{key}.0",
            f"+{key}",
            f"{key}\n",
            f"{key:019d}",
            "a|b",
            "",
            "٣",
        )

    def company_name(self) -> str | None:
        name = " ".join(self.sample(NAME_WORDS, self.choice([1, 3, 4, 4, 5, 9, 10])))
        return self.pick(name, name, name.lower(), "...")


def _make_register_row(
    rng: _RandomValueGenerator, ruc: int, site: int, taxpayer_type: str
) -> dict:
    return {
        "numero_ruc": ruc,
        "numero_establecimiento": site,
        "razon_social": rng.company_name(),
        "nombre_fantasia_comercial": rng.pick(*TRADE_NAMES),
        "estado_contribuyente": rng.pick(
            *["ACTIVO"] * 9, "SUSPENDIDO", "Suspendido", ""
        ),
        "estado_establecimiento": rng.pick("ABIERTO", "CERRADO", "abierto"),
        "actividad_economica": rng.pick(*ACTIVITY_TEXTS[:4] * 2, *ACTIVITY_TEXTS),
        "tipo_contribuyente": rng.maybe(taxpayer_type, 0.04),
        "clase_contribuyente": rng.pick("RIMPE", "RIMPE", "RIMPE", "GENERAL", "rimpe"),
        "obligado_llevar_contabilidad": rng.pick("SI", "NO", "NO", "si"),
        "agente_retencion": rng.pick("SI", "NO", "NO", "S"),
        "contribuyente_especial": rng.pick("SI", "NO", "NO", "NO"),
        "identificacion_representante_legal": rng.maybe(rng.choice(PERSONS), 0.6),
        "direccion_completa": rng.pick('CALLE 1 | "B"\r\nPISO 2', "", "AV. 2"),
    }


def _make_billing_history(
    rng: _RandomValueGenerator, site: tuple[int, int], site_ids: dict
) -> list[dict]:
    base_amount = rng.choice([900, 20_000, 40_000, 71_000, 90_000])
    noise = rng.choice([0, 0.1, 0.1, 0.25, 0.7])
    error_rate = rng.choice([0, 0, 0, 0.06])
    months = rng.choice([MONTHS] * 4 + [MONTHS[4:], MONTHS[:9], rng.sample(MONTHS, 9)])
    rows = []
    for month in [*months, "2025/1", "2025/13"]:
        count = float(round(10 * (1 + rng.uniform(-noise, noise))))
        total = round(base_amount * (1 + rng.uniform(-noise, noise)), 2)
        if rng.random() < 2 * error_rate:
            total = rng.choice([0.0, -total, total / 4])
        is_reassigned = rng.random() < 0.004
        rows.append(
            {
                "numero_ruc": rng.maybe(site[0], error_rate / 2),
                "codigo_establecimiento": rng.maybe(site[1], error_rate / 2),
                "id_establecimiento": rng.maybe(
                    1070 if is_reassigned else site_ids[site], error_rate
                ),
                "periodo": month,
                "numero_facturas": rng.maybe(count, error_rate / 3),
                "total_facturas": rng.maybe(total, error_rate / 3),
                "ticket_promedio": rng.maybe(round(total / 10, 2), error_rate / 3),
                "cargado_en": START + timedelta(days=rng.randrange(400)),
            }
        )
    return rows


def _make_invoice_row(
    rng: _RandomValueGenerator, site: tuple[int, int], site_ids: dict
) -> dict:
    buyer = rng.choice(TAXPAYERS[max(0, TAXPAYERS.index(site[0]) - 1) :][:2])
    cents = rng.choice([0, -500, 800, 1000, 1200, rng.randrange(700, 1600), 10**14 - 1])
    return {
        "numero_comprobante": rng.pick(
            *[f"001-{rng.randrange(120):03d}"] * 9, "", "a", "A "
        ),
        "ruc_vendedor": rng.maybe(site[0], 0.02),
        "id_establecimiento": rng.maybe(site_ids[site], 0.02),
        "codigo_establecimiento": rng.pick(f"{site[1]:03d}", f"{site[1]}"),
        "dia": rng.pick(*range(0, 33)),
        "mes": rng.pick(*range(1, 14)),
        "anio": rng.pick(*[2025] * 20, 2024, 25, 2100),
        "tipo_id_comprador": rng.pick("RUC", "RUC", "CEDULA", "ruc"),
        "id_comprador": rng.pick(
            rng.spelling(buyer), "9999999999999", "000", "ab1", "AB1"
        ),
        "total": rng.maybe(
            Decimal(cents if site[1] == 1 else cents % 10**4) / 100, 0.02
        ),
        "tabla_origen": rng.choice(
            [
                "facturas_2025_01",
                "facturas_2025_02",
                "copia_2025_02_b",
                "facturas_2026_01",
            ]
            + ["a mano/año=25%", "facturas_2025_13", ""]
        ),
        "recibido_en": START
        + timedelta(days=40 * rng.randrange(9), hours=rng.choice([0, 23])),
    }


def _make_cadastre_row(rng: _RandomValueGenerator, ruc: int) -> dict:
    return {
        "numero_ruc": ruc,
        "estado_contribuyente": rng.pick(" activo ", "PASIVO", ""),
        "clase_contribuyente": rng.pick("Rimpe", "GENERAL", "RIMPE\t"),
        "tipo_contribuyente": rng.pick("SOCIEDAD", "persona natural", " "),
        "actividad_economica": rng.pick(*ACTIVITY_TEXTS, "VENTA DE PAN"),
        "obligado": rng.pick("S", "N", "N"),
        "agente_retencion": rng.pick("S", "N", "SI"),
        "especial": rng.pick("S", "N", "s"),
    }


def _make_payroll_row(rng: _RandomValueGenerator) -> dict:
    return {
        "ruc_empleador": rng.pick(*TAXPAYERS, 5),
        "cedula_afiliado": rng.pick(*PERSONS),
        "telefono_sucursal": rng.maybe(rng.choice(PHONES), 0.6),
        "telefono_afiliado": rng.maybe(rng.choice(PHONES), 0.9),
        "email_afiliado": rng.maybe("alguien@correo.example", 0.9),
    }


def _make_balance_row(rng: _RandomValueGenerator) -> dict:
    return {
        "ruc": rng.maybe(rng.choice(TAXPAYERS), 0.3),
        "expediente": rng.randrange(40),
        "anio": 2024,
        "nombre": rng.company_name(),
        "descripcion_rama": rng.pick("COMERCIO", ""),
        "cuenta": rng.pick("CUENTA_401", "CUENTA_401", "cuenta_401", "CUENTA_1"),
        "valor": rng.pick(0.0, -5.0, *[rng.randrange(10**8) / 100 for _ in range(6)]),
    }


def _make_contact_row(rng: _RandomValueGenerator) -> dict:
    emails = [
        "",
        " Uno@Correo.example ",
        "uno@correo.example",
        "a@b@c",
        "@x",
        "no tiene",
        "ñ@x",
    ]
    phones = [0.0, 22000001.0, 99.5, -3.0, 1e15, 2e15, 991234567.0]
    return {
        "numero_ruc": rng.spelling(rng.choice(TAXPAYERS)),
        "email": rng.pick(*emails),
        "email_representante": rng.pick(*emails),
        "telefono": rng.pick(*phones),
        "telefono_representante": rng.pick(*phones),
    }
