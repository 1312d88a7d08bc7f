FROM deals WHERE deal_stage = 'Won'
