from fileledger.functions.pyhelpers import normalise_company_name
from tests.builders import O1, P1, inbound_row, ledger

PAYLOADS = {
    "1": "HDR|NOMN|1|2|20250101000000\r\nLIN|1|10|5|dth\r\nLIN|2|11|6| gj \r\nTRL|2\r\n",
    "2": "HDR|CONF|1|2|x\nNTE|héllo\nLIN|1|10|5|DTH\n",
    "3": "LIN|1|1|1|DTH\nTRL|1\n",
    "4": "",
    "5": "HDR|X\n\nLIN|1|10|5|DTH\nLIN|x|1|1|DTH\nLIN|3|1|1\nTRL|3\n",
    "6": "HDR|X\nTRL|abc\n",
}


def payload_ledger(spark):
    rows = [inbound_row(f"DDDDDDDD-0000-4000-8000-00000000000{k}", O1, P1, plaintext=v)
            for k, v in PAYLOADS.items()]
    return ledger(spark, inbound_files=rows + rows[:1])


def test_company_name_normalisation():
    assert normalise_company_name("  ACME,  Gas Co.  ") == "acme gas co"
    assert normalise_company_name("Ｆｕｌｌ Width") == "full width"
    assert normalise_company_name(None) is None
